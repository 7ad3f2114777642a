"""Surrogates are other values, one for each value; the data are made up."""

import itertools
import string

import pytest

from meterflow.llm import surrogates

KEYS = [bytes([n]) * 32 for n in range(3)]


@pytest.mark.parametrize("key", KEYS)
def test_every_short_name_gets_another_and_none_twice(key):
    names = ["".join(n) for n in itertools.product("AEP", string.ascii_lowercase, "aein")]
    found = [surrogates.surrogate("name", f"Mr {n}", key) for n in names]
    assert len(set(found)) == len(names)
    assert all(f"Mr {n}" != new for n, new in zip(names, found, strict=True))


@pytest.mark.parametrize("name", ["Żółć", "Łukasz", "Ἀθηνᾶ", "მარიამ", "محمد", "王小明", "Őry"])
def test_letters_of_all_scripts_change(name):
    assert all(surrogates.disguised(c, key, "surname") != c for key in KEYS for c in name if c.isalpha())
    assert all(surrogates.disguised(name, key, "surname") != name for key in KEYS)


def test_the_ring_is_walked_once():
    rings = [list(surrogates.following([1, 0, 2], [2, 3, 4], key, "t")) for key in KEYS]
    assert all(len(ring) == 23 and len({tuple(n) for n in ring}) == 23 for ring in rings)


def test_account_and_social_security_numbers():
    account, text = "DE89 3704 0044 0532 0130 00", "Pay to DE89 3704 0044 0532 0130 00, not DE88 3704 0044 0532 0130 00X; SSN 078-05-1120."
    found = {m.lastgroup: m.group() for m in surrogates.entities(text)}
    assert found["account"] == account and found["social"] == "078-05-1120"
    for key in KEYS:
        new = surrogates.surrogate("account", account, key)
        assert new != account and new[:2] == "DE" and surrogates.account_holds(new)
        assert surrogates.surrogate("social", "078-05-1120", key) != "078-05-1120"
