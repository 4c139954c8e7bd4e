"""Users of one person, against a plain union of sets.  All users are made up."""

import random
from collections import Counter

import pytest

from lakeledger.operators.identities import resolve_identities
from lakeledger.plans import queries as Q


def people(users):
    """Merge the sets of users that share a value, the smaller into the larger."""
    group, first = {u: {u} for u, *_ in users}, {}
    for user, *values in users:
        for value in enumerate(values):
            if value[1] is not None:
                a, b = group[first.setdefault(value, user)], group[user]
                if a is not b:
                    small, large = sorted((a, b), key=len)
                    large |= small
                    group.update(dict.fromkeys(small, large))
    return Counter((u, min(group[u]), len(group[u])) for u, *_ in users)


def chain(n):
    names = [f"u{i:05d}" for i in random.Random(6).sample(range(n), n)]
    return [(u, f"d{i // 2}", f"e{(i + 1) // 2}") for i, u in enumerate(names)]


def crowd(n):
    return [(f"u{i}", "one document" if i % 3 else None, f"e{i}" if i % 3 else "one email") for i in range(n)]


def mixed(n):
    draw = random.Random(7)
    return [(f"u{i}", draw.choice([None, f"x{draw.randrange(n)}"]), draw.choice([None, f"x{draw.randrange(n)}"]))
            for i in range(n)]


@pytest.mark.parametrize("users", [chain(3000), crowd(3000), mixed(400), [("a", None, None)], []],
                         ids=["chain", "crowd", "mixed", "alone", "none"])
def test_people_equal_merged_sets(spark, users):
    frame = spark.createDataFrame(users, "user_id string, document_id string, email string")
    assert Counter(map(tuple, resolve_identities(frame).collect())) == people(users)


def test_current_users(spark, odd):
    users = [tuple(r) for r in Q.current_users(spark, odd).select("user_id", "document_id", "email").collect()]
    assert Counter(map(tuple, Q.resolve_user_identities(spark, odd).collect())) == people(users)
