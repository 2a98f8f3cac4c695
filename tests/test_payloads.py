from pyspark.sql import functions as F

from pitchside.functions import payloads


def _run(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rep = df.select("t", payloads.repair_quotes(F.col("t")).alias("r"))
    out = rep.select("t", "r", payloads.parse_object(F.col("r")).alias("p")).select(
        "t", "r", payloads.validated_text(F.col("r"), F.col("p")).alias("v"),
        payloads.stat_map(F.col("r"), F.col("p")).alias("m"),
    )
    return {row.t: row for row in out.collect()}


CASES = [
    ("{u'shots': u'12'}", '{"shots": "12"}', True, {"shots": "12"}),
    ("{'shots':12}", '{"shots":12}', True, {"shots": "12"}),
    ("{u'venue': u'Passau'}", '{"venue": "Passau"}', True, {"venue": "Passau"}),
    ("{u'shots': u''}", '{"shots": ""}', True, {"shots": ""}),
    ("{'coach': \"O'Neil\"}", '{"coach": "O\'Neil"}', True, {"coach": "O'Neil"}),
    ("{}", "{}", True, {}),
    ("{u'coach': u\"O'Neil\"}", '{"coach": u"O\'Neil"}', False, {}),
    ("{u'shots': u' 12'}", '{"shots": u" 12"}', False, {}),
    ("{'shots': None}", '{"shots": None}', False, {}),
    ("{'a': ['x']}", "{\"a\": ['x']}", False, {}),
    ("{u'city': u'K\\xf6ln'}", '{"city": "K\\xf6ln"}', False, {}),
    ('{"note": "fans\' end"}', '{"note": "fans" end"}', False, {}),
    ("{u'shots': u'1", '{"shots": "1', False, {}),
]


def test_repair_validate_decode(spark):
    got = _run(spark, [c[0] for c in CASES])
    for raw, repaired, ok, decoded in CASES:
        row = got[raw]
        assert row.r == repaired, raw
        assert (row.v == repaired) == ok if repaired != "{}" else row.v == "{}", raw
        assert row.m == decoded, raw


def test_strict_object_rules(spark):
    texts = [
        '{"a": "1"} {"b": "2"}',   # text after the object
        '{"a": "1"}}',             # stray closing brace
        ' {"a": "1"}',             # white space outside the braces
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "1", "a": "2"}',    # repeated key: last wins
        '{"a": [1, {"b": true}], "c": null, "d": false}',
        '{"a": "x}"}',             # brace inside a string
    ]
    got = _run(spark, texts)
    assert got[texts[0]].v == "{}" and got[texts[0]].m == {}
    assert got[texts[1]].v == "{}"
    assert got[texts[2]].v == "{}"
    assert got[texts[3]].v == "{}"
    assert got[texts[4]].v == "{}"
    assert got[texts[5]].m == {"a": "2"}
    assert got[texts[6]].m == {"a": '[1,{"b":true}]', "c": None, "d": "false"}
    assert got[texts[7]].m == {"a": "x}"}


def test_null_payload(spark):
    df = spark.createDataFrame([(None,)], "t string")
    r = df.select(payloads.repair_quotes(F.col("t")).alias("r"))
    row = r.select("r", payloads.stat_map(F.col("r"), payloads.parse_object(F.col("r"))).alias("m")).first()
    assert row.r is None and row.m == {}


def test_numbers_keep_their_text(spark):
    text = '{"a": 1.20, "b":1e5, "c": "x: 3.10", "d": {"e": [1, {"f": "}"}]}, "g": -0, "h": 007.5e}'
    good = text.replace("007.5e", "12")
    got = _run(spark, [text, good, '{"a": 1.2.3}'])
    assert got[text].m == {} and got['{"a": 1.2.3}'].m == {}
    assert got[good].m == {"a": "1.20", "b": "1e5", "c": "x: 3.10", "d": '{"e":[1,{"f":"}"}]}', "g": "-0", "h": "12"}
