"""Families of tickets that name each other as parents."""

from ticketlake.operators.families import resolve_roots


def test_long_chains_resolve_and_circles_do_not(spark):
    """Tickets 0 to 20 form one chain; 30 and 31, and those below them, go round in a circle."""
    parents = {0: None, **{i: i - 1 for i in range(1, 21)}, 30: 31, 31: 30, 32: 31, 40: None}
    links = spark.createDataFrame(list(parents.items()), "incident_id long, parent long")
    found = {r["incident_id"]: (r["root_id"], r["depth"]) for r in resolve_roots(links).collect()}
    assert found == {**{i: (0, i) for i in range(21)}, **{i: (None, None) for i in (30, 31, 32)}, 40: (40, 0)}
