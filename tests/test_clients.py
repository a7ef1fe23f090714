"""Accounts of one client, against a plain search over shared keys."""

import re

import pytest
from compare import data_dir

from zonemart.plans.crm.clients import account_duplicates, linked_groups
from zonemart.plans.crm.quality import latest_per_key_account


def by_search(carried):
    """Smallest id that each id reaches over shared keys."""
    found = {}
    for start in sorted(carried):
        waiting = [start] if start not in found else []
        while waiting:
            one = waiting.pop()
            if one not in found:
                found[one] = start
                waiting += [other for other, keys in carried.items() if keys & carried[one]]
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_groups_of_accounts(spark, scale):
    folder, carried = data_dir(scale), {}
    for r in latest_per_key_account(spark, folder).collect():
        tax = {n: re.sub("[^0-9]", "", v or "") for n, v in ((14, r.cnpj__c), (11, r.cpf__c))}
        email = (r.email__c or "").strip(" ").lower()
        carried[r.id] = {v for n, v in tax.items() if len(v) == n} | ({email} if "@" in email else set())
    groups = by_search(carried)
    sizes = list(groups.values())
    got = {r.idConta: (r.grupo, r.contas) for r in account_duplicates(spark, folder).collect()}
    assert got == {i: (g, sizes.count(g)) for i, g in groups.items()}


def test_long_chains_and_popular_keys(spark):
    chain = [(f"n{i:03d}", f"k{j}") for i in range(60) for j in (i, i + 1)][::-1]
    star = [(f"s{i:03d}", "everyone") for i in range(500)] * 2
    links = spark.createDataFrame([*chain, *star, ("alone", "own")], "id string, key string")
    got = {r.id: r.grupo for r in linked_groups(links).collect()}
    assert got == {**{i: "n000" for i, _ in chain}, **{i: "s000" for i, _ in star}, "alone": "alone"}
