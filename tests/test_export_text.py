"""Exported text comes back unchanged, white space included."""


def test_replica_export_keeps_the_source_groups(spark, sf001, scratch):
    from propensa.plans import ranking
    from propensa.sources import tables

    export = ranking.replica_export(spark, sf001, destinations=[f"{scratch}/{k}" for k in range(3)])
    groups = {r[0] for r in export.select("variable1").collect()}
    source = tables.customer_months(spark, sf001).where("p_codmes = 201912")
    assert {" G2", "G3 "} & {r[0] for r in source.select("grp_campecs06m").collect()} <= groups
