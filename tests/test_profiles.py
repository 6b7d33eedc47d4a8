"""Profile-state jobs against their reference SQL, and identities against a union-find."""

from __future__ import annotations

import pytest

from riskstream.plans import profiles
from tests.conftest import assert_same_rows

CASES = [
    ("current_customer_profiles", profiles.current_customer_profiles, profiles.CURRENT_CUSTOMER_PROFILES_SQL),
    ("profile_history", profiles.profile_history, profiles.PROFILE_HISTORY_SQL),
    ("conflicting_profiles", profiles.conflicting_profiles, profiles.CONFLICTING_PROFILES_SQL),
    ("profile_changes_since_snapshot", profiles.profile_changes_since_snapshot, profiles.PROFILE_CHANGES_SINCE_SNAPSHOT_SQL),
    ("risk_with_current_profile", profiles.risk_with_current_profile, profiles.RISK_WITH_CURRENT_PROFILE_SQL),
    ("risk_with_profile_as_of", profiles.risk_with_profile_as_of, profiles.RISK_WITH_PROFILE_AS_OF_SQL),
    ("daily_risk_by_birth_year", profiles.daily_risk_by_birth_year, profiles.DAILY_RISK_BY_BIRTH_YEAR_SQL),
    ("risk_join_normalized_email", profiles.risk_join_normalized_email, profiles.RISK_JOIN_NORMALIZED_EMAIL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_job_matches_reference_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), sql, sf_mid)


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_linked_identities_match_union_find(spark, sf_mid):
    docs = (
        profiles.change_documents(spark, sf_mid).select("email", "phone")
        .unionByName(profiles.snapshot_documents(spark, sf_mid).select("email", "phone"))
        .collect()
    )
    pairs, emails = [], set()
    for email, phone in docs:
        norm = email.strip().lower() if email is not None else None
        norm = norm or None
        phone = phone or None
        if norm:
            emails.add(norm)
            pairs.append((("e", norm), ("e", norm)))
        if norm and phone:
            pairs.append((("e", norm), ("p", phone)))
    find = _union_find_groups(pairs)
    members = {}
    for e in emails:
        members.setdefault(find(("e", e)), set()).add(e)
    expected = {e: (min(members[find(("e", e))]), len(members[find(("e", e))])) for e in emails}
    got = {r.email_norm: (r.identity, r.group_size) for r in profiles.linked_customer_identities(spark, sf_mid).collect()}
    assert got == expected
