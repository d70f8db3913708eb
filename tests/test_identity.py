"""Links between registers: accuracy on known people, and no use of ids."""

import pytest
from pyspark.sql import functions as F

from lakecheck.operators.current import current_employees
from lakecheck.operators.linkage import AGREES, DIFFERS, MISSING, match_probabilities
from lakecheck.plans.identity import NEW_REGISTER_FROM, link_people_across_ids, link_registers
from lakecheck.sources.tables import EMPLOYEE_ROWS, read_input


def _registers(spark, folder):
    rows = read_input(spark, folder, EMPLOYEE_ROWS)
    is_new = F.col("extracted_at") >= F.lit(NEW_REGISTER_FROM).cast("timestamp")
    return rows.where(~is_new), rows.where(is_new)


def _check_accuracy(links, old, new):
    people = {r[0] for r in current_employees(old, []).collect()} & {r[0] for r in current_employees(new, []).collect()}
    assert len({r.old_key for r in links}) == len({r.new_key for r in links}) == len(links)
    assert all(0.5 <= r.match_probability <= 1 for r in links)
    right = {r.old_key for r in links if r.old_key == r.new_key}
    assert len(right) >= 0.97 * len(links)
    assert len(right & people) >= 0.95 * len(people)


@pytest.mark.parametrize("folder", ["sf001", "sf0001"])
def test_most_people_are_found_and_few_confused(spark, request, folder):
    folder = request.getfixturevalue(folder)
    _check_accuracy(link_people_across_ids(spark, folder).collect(), *_registers(spark, folder))


def test_other_ids_give_the_same_links(spark, sf0001):
    old, new = _registers(spark, sf0001)
    usable = F.trim("employee_id").rlike("^[0-9]{1,12}$")
    # Reversing the digits and adding one in front renumbers everyone in another order.
    other = F.when(usable, F.concat(F.lit("1"), F.lpad(F.reverse(F.trim("employee_id").cast("long").cast("string")), 11, "0"))).otherwise(F.col("employee_id"))
    before = {(r.old_key, r.new_key, round(r.match_probability, 9)) for r in link_registers(old, new).collect()}
    after = link_registers(old, new.withColumn("employee_id", other).withColumn("manager_id", F.lit("1"))).collect()
    assert before == {(r.old_key, int(str(r.new_key)[1:].lstrip("0")[::-1].ljust(10, "0")), round(r.match_probability, 9)) for r in after}


def test_fit_tells_matches_from_coincidences():
    chance = [(0.9, 1e-4), (1.0, 1e-3), (1.0, 0.5)]
    patterns = {(AGREES, AGREES, AGREES): 900, (MISSING, AGREES, AGREES): 100, (DIFFERS, AGREES, DIFFERS): 450, (DIFFERS, AGREES, AGREES): 460}
    found = match_probabilities(patterns, chance, 1_000, 1_000)
    assert found[AGREES, AGREES, AGREES] > 0.99
    assert found[DIFFERS, AGREES, DIFFERS] < 0.05


def test_odd_and_empty_registers(spark, odd):
    old, new = _registers(spark, odd)
    assert link_registers(old.limit(0), new).count() == 0
    assert link_registers(old, new.limit(0)).count() == 0
    found = link_registers(old, new).collect()
    assert len({r.old_key for r in found}) == len({r.new_key for r in found}) == len(found)
