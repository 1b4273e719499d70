"""Groups of incident ids follow chains of case numbers of any length."""

from blotter.operators.identities import link_incident_identities


def groups(spark, rows):
    found = link_incident_identities(spark.createDataFrame(rows, "id long, casenumber string"))
    return {r["id"]: (r["incident_id"], r["ids"], r["casenumbers"]) for r in found.collect()}


def test_long_chain_hot_case_number_and_lone_ids(spark):
    chain = [(k, f"C{n}") for k in range(100, 140) for n in (k, k + 1)]
    shared = [(k, " H ") for k in range(1000, 1500)] + [(1000, "H"), (1200, "x")]
    alone = [(5, "A"), (5, "A"), (6, "a"), (7, None), (None, "A"), (8, ""), (9, "  ")]
    got = groups(spark, chain + shared + alone)
    assert {got[k] for k in range(100, 140)} == {(100, 40, 41)}
    assert {got[k] for k in range(1000, 1500)} == {(1000, 500, 2)}
    assert (got[5], got[6], got[8], got[9]) == ((5, 1, 1), (6, 1, 1), (8, 2, 1), (8, 2, 1))
    assert len(got) == 40 + 500 + 4


def test_no_rows(spark):
    assert groups(spark, []) == {}
