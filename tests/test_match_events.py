"""Event lists written as Python literals. All events are made up."""

from pitchside.functions import literals

COLUMNS = "match_id string, league string, season_start_year int, team_home string, team_away string, events string"


def test_only_lists_of_plain_dicts_are_read():
    good = {
        "[]": [], " [ {} , {'a': 1,} ] ": [{}, {"a": 1}], '''[{u'a': u"O'Neil", "b": -5, 'c': None}]''': [{"a": "O'Neil", "b": -5, "c": None}],
        r"[{u'a': u'J\xf6rg Ł\t\'x\' \\'}]": [{"a": "Jörg Ł\t'x' \\"}], "[{'a': 1, 'a': 2}]": [{"a": 2}], r"[{'a': '\d'}]": [{"a": "\\d"}]}
    for text, want in good.items():
        assert literals.read_dicts(text) == want
    for text in ["", "null", "{}", "[1]", "[{'a': 1.5}]", "[{'a': True}]", "[{'a': [1]}]", "[{1: 2}]", "[{'a': 'b' 'c'}]", "[{'a': b'c'}]", "[{'a': 'b}]",
                 "[{'a': 1}", "[{'a': 1}]]", "[{'a': 007}]", "[{a: 1}]", r"[{'a': '\x4'}]", "[{'a': 1}, None]", "[{'a': 'b\nc'}]", "[" + "{'a': 'b'}, " * 50_000]:
        assert literals.read_dicts(text) is None
