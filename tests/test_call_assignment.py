"""Leads given to agents: as many as an exhaustive search for better assignments finds."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from leadflow import jobs
from leadflow.operators.assignment import largest_assignment


def most(pairs, capacities):
    """The greatest number of leads that can have an agent, by moving leads on one after the other."""
    agents, holds = defaultdict(set), defaultdict(list)
    for lead, agent in pairs:
        if lead is not None and capacities.get(agent, 0) > 0:
            agents[lead].add(agent)

    def placed(lead, seen):
        for agent in agents[lead] - seen:
            seen.add(agent)
            if len(holds[agent]) < capacities[agent]:
                holds[agent].append(lead)
                return True
            for i, other in enumerate(holds[agent]):
                if placed(other, seen):
                    holds[agent][i] = lead
                    return True
        return False

    return sum(placed(lead, set()) for lead in list(agents))


def assigned(spark, pairs, capacities):
    rows = largest_assignment(spark.createDataFrame(pairs, "lead string, agent string"),
                              spark.createDataFrame(list(capacities.items()), "agent string, capacity long")).collect()
    assert len({row.lead for row in rows}) == len(rows) and {tuple(row) for row in rows} <= set(pairs)
    assert all(n <= capacities[agent] for agent, n in Counter(row.agent for row in rows).items())
    return len(rows)


def test_as_many_leads_as_possible(spark):
    draw = random.Random(5)
    capacities = {f"a{i}": draw.choice([0, 1, 2, 3, 12]) for i in range(12)}
    pairs = [(f"l{draw.randrange(60)}", f"a{min(draw.randrange(14), draw.randrange(14))}") for _ in range(130)]
    pairs += pairs[:5] + [(None, "a1"), ("l1", None), ("l2", "unheard of")]
    assert assigned(spark, pairs, capacities) == most(pairs, capacities)


def test_leads_move_on_along_a_chain(spark):
    # Each agent takes one lead. All but the first lead may go to two agents, so one wrong choice moves many.
    pairs = [("l0", "a0")] + [(f"l{i}", f"a{i - d}") for i in range(1, 7) for d in (0, 1)]
    assert assigned(spark, pairs, {f"a{i}": 1 for i in range(7)}) == 7


def test_nothing_to_assign(spark):
    assert assigned(spark, [], {"a": 1}) == assigned(spark, [("l", "a")], {}) == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_call_list_of_given_tables(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    log = {row.log_id: row for row in spark.read.parquet(f"{folder}/dialer_log.parquet").collect()
           if row.campaign_id == "OBHOME01" and row.agent_user is not None and row.call_ts is not None
           and dt.datetime(2026, 7, 1) <= row.call_ts < dt.datetime(2026, 8, 1)}
    days, calls = defaultdict(set), Counter(row.agent_user for row in log.values())
    for row in log.values():
        days[row.agent_user].add(row.call_ts.date())
    capacities = {agent: math.ceil(n / len(days[agent])) for agent, n in calls.items()}
    order = {row.phone: row.call_order for row in jobs.next_call_list(spark, folder).collect()}
    expected = {phone: n for phone, n in order.items() if n <= sum(capacities.values())}
    pairs = {(row.phone, row.agent_user) for row in log.values()}
    rows = jobs.assign_call_list(spark, folder).collect()
    assert len(rows) == len(expected) and {row.phone: row.call_order for row in rows} == expected
    assert all(n <= capacities[agent] for agent, n in Counter(row.agent_user for row in rows).items())
    assert all(row.known == ((row.phone, row.agent_user) in pairs) for row in rows)
    assert sum(row.known for row in rows) == most([pair for pair in pairs if pair[0] in expected], capacities)
