"""Random noise that hides single people in published counts (differential privacy)."""

from __future__ import annotations

from fractions import Fraction
from random import SystemRandom

from pyspark.sql import Column
from pyspark.sql import functions as F

_random = SystemRandom()


def _happens(chance: Fraction) -> bool:
    return _random.randrange(chance.denominator) < chance.numerator


def _happens_exp(x: Fraction) -> bool:
    """True with a probability of exactly ``exp(-x)``."""
    while x > 1:
        if not _happens_exp(Fraction(1)):
            return False
        x -= 1
    tries = 1
    while _happens(x / tries):
        tries += 1
    return tries % 2 == 1


def two_sided_geometric(epsilon: float) -> int:
    """A whole number ``n`` with a probability in proportion to ``exp(-epsilon * abs(n))``.

    It is drawn with whole numbers from the system's secure source: rounded logarithms would
    make some outputs impossible beside others, and so reveal who is counted.
    """
    rate = Fraction(epsilon)
    draws = [0, 0]
    for side in (0, 1):
        while _happens_exp(rate):
            draws[side] += 1
    return draws[0] - draws[1]


def noisy_count(count: Column, epsilon: float) -> Column:
    """``count`` with noise, never below 0.

    If each person counts in one row at most, one person more or less changes the
    probability of any outcome by a factor of ``exp(epsilon)`` at most.  Every evaluation draws
    anew, so store the result and publish the stored one.
    """
    if not epsilon > 0:
        raise ValueError("epsilon must be above 0")
    noise = F.udf(lambda _: two_sided_geometric(epsilon), "long").asNondeterministic()
    return F.greatest(F.lit(0), count + noise(count))
