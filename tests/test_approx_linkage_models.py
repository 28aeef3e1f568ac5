"""Approximate statistics within their error bounds, VIN groups against a brute-force
union-find, and the injury models on their holdout."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_dir, duck
from crashlens import jobs
from crashlens.operators.components import connected_components
from crashlens.plans import linkage, models
from crashlens.session import stored
from crashlens.sources.catalog import TABLE_NAMES, read_table, stored_columns


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    got = {r.table: r.crashes_estimate for r in jobs.approx_distinct_crashes(spark, path).collect()}
    assert set(got) == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        exact = con.sql(f"SELECT count(DISTINCT crash_id) FROM {name}").fetchall()[0][0]
        assert abs(got[name] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_zips(spark, folder):
    path = data_dir(folder)
    exact = dict(duck(path).sql(
        "SELECT drvr_zip, count(*) FROM crash_persons WHERE drvr_zip IS NOT NULL GROUP BY 1").fetchall())
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = jobs.approx_top_driver_zips(spark, path).collect()
    assert len(got) == 20
    for r in got:
        assert abs(r.est_persons - exact[r.drvr_zip]) <= 0.01 * exact[r.drvr_zip]
        assert exact[r.drvr_zip] >= 0.99 * twentieth


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_age_quartiles_ranks(spark, folder):
    path = data_dir(folder)
    ages = {}
    for sev, age in jobs.clean_persons(spark, path).select("prsn_injry_sev_id", "prsn_age") \
            .where(F.col("prsn_age").isNotNull()).collect():
        ages.setdefault(sev, []).append(age)
    got = jobs.approx_age_quartiles(spark, path).collect()
    assert {r.prsn_injry_sev_id for r in got} == set(ages)
    for r in got:
        values = sorted(ages[r.prsn_injry_sev_id])
        n = len(values)
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            # Some rank of v among the ages lies within 1% of n of the exact rank.
            low = sum(1 for x in values if x < v)
            high = sum(1 for x in values if x <= v)
            assert low - 0.01 * n - 1 <= q * n <= high + 0.01 * n + 1


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_vin = {}
    for crash, vin in pairs:
        by_vin.setdefault(vin, set()).add(crash)
    for crashes in by_vin.values():
        crashes = sorted(crashes)
        for c in crashes[1:]:
            parent[find(c)] = find(crashes[0])
    members = {}
    for crashes in by_vin.values():
        if len(crashes) >= 2:
            for c in crashes:
                members.setdefault(find(c), set()).add(c)
    return {c: (min(m), len(m)) for m in members.values() for c in m}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vin_groups_match_union_find(spark, folder):
    path = data_dir(folder)
    pairs = read_table(spark, path, "crash_units").where("vin IS NOT NULL") \
        .select("crash_id", "vin").collect()
    expected = _union_find_groups(pairs)
    got = {r.crash_id: (r.group_id, r.group_crashes)
           for r in jobs.vin_linked_crash_groups(spark, path).collect()}
    assert got == expected


def test_components_follow_long_chains(spark):
    from crashlens.operators.components import connected_components

    # A chain 1-2-3-...-40 linked by made-up VINs, plus an unrelated pair.
    edges = [(i, f"V{i}") for i in range(1, 41)] + [(i + 1, f"V{i}") for i in range(1, 40)]
    edges += [(100, "W"), (101, "W")]
    df = spark.createDataFrame(edges, "crash_id bigint, vin string")
    got = dict(connected_components(df, "crash_id", "vin").collect())
    assert all(got[i] == 1 for i in range(1, 41)) and got[100] == got[101] == 100


def test_fatality_model_scores_the_whole_holdout(spark):
    path = data_dir("sf0.01")
    persons = read_table(spark, path, "crash_persons")
    holdout = persons.where(models.is_holdout()).where(
        F.col("prsn_injry_sev_id").isin(*models.SEVERITY_ORDER))
    scored = jobs.fatality_risk_model(spark, path)
    assert scored.columns == ["crash_id", "unit_nbr", "prsn_nbr", "p_killed"]
    assert scored.count() == holdout.count()
    assert scored.where((F.col("p_killed") < 0) | (F.col("p_killed") > 1)).count() == 0


def test_fatality_model_ranks_deaths_first(spark):
    path = data_dir("sf0.1")
    units = read_table(spark, path, "crash_units")
    data = models.labelled_persons(read_table(spark, path, "crash_persons"), units)
    model = models.fit_fatality_model(data.where(~models.is_holdout()))
    scored = model.transform(data.where(models.is_holdout()))
    assert scored.where("killed = 1").count() >= 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="killed") \
        .evaluate(scored)
    assert auc >= 0.80


def test_each_value_of_the_training_rows_is_one_feature(spark):
    path = data_dir("sf0.001")
    data = models.labelled_persons(read_table(spark, path, "crash_persons"),
                                   read_table(spark, path, "crash_units"))
    columns = (*models.PERSON_FEATURES, *models.UNIT_FEATURES, *models.DERIVED_FEATURES)
    values = data.agg(*[F.count_distinct(c).alias(c) for c in columns]).first()
    model = models.fit_fatality_model(data)
    assert model.stages[-1].numFeatures == sum(values)
    row = model.transform(data.withColumn("age_band", F.lit("made up for the test"))).first()
    assert row.features.numNonzeros() == len(columns) - 1


def test_severity_model_beats_the_majority_class_on_balanced_recall(spark):
    path = data_dir("sf0.1")
    out = jobs.injury_severity_model(spark, path)
    assert out.columns == ["crash_id", "unit_nbr", "prsn_nbr", "prsn_injry_sev_id",
                           "predicted_severity", "confidence"]
    hit = (F.col("prsn_injry_sev_id") == F.col("predicted_severity")).cast("double")
    recalls = [r[1] for r in out.groupBy("prsn_injry_sev_id").agg(F.avg(hit)).collect()]
    assert len(recalls) == len(models.SEVERITY_ORDER)
    # Always predicting the commonest level gives a macro recall of 1/5.
    assert sum(recalls) / len(recalls) >= 0.3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vin_groups_match_sql(spark, folder):
    from conftest import assert_same_as_sql
    from crashlens.plans.linkage import VIN_LINKED_CRASH_GROUPS_SQL

    path = data_dir(folder)
    assert_same_as_sql(jobs.vin_linked_crash_groups(spark, path), duck(path),
                       VIN_LINKED_CRASH_GROUPS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_zips_are_exact_while_the_sketch_holds_every_zip(spark, folder):
    from conftest import assert_same_as_sql
    from crashlens.plans.approximate import APPROX_TOP_DRIVER_ZIPS_SQL

    path = data_dir(folder)
    assert_same_as_sql(jobs.approx_top_driver_zips(spark, path), duck(path),
                       APPROX_TOP_DRIVER_ZIPS_SQL)


def test_components_settle_on_an_unlucky_chain_and_a_common_link(spark):
    chain = [0, *range(300, 0, -1)]
    pairs = [(c, f"v{i}") for i, ends in enumerate(zip(chain, chain[1:])) for c in ends]
    pairs += [(1000 + i, "common") for i in range(5000)]
    edges = spark.createDataFrame(pairs, "crash_id bigint, vin string")
    got = connected_components(edges, "crash_id", "vin").groupBy("component").count().collect()
    assert {tuple(r) for r in got} == {(0, 301), (1000, 5000)}


def test_a_renamed_column_is_reported(spark, scratch):
    units = read_table(spark, data_dir("odd"), "crash_units")
    units.withColumnRenamed("veh_make_id", "make").write.parquet(scratch + "/crash_units.parquet")
    with pytest.raises(ValueError, match="veh_make_id"):
        stored_columns(spark, scratch, "crash_units")


def test_settled_components_leave_later_rounds(spark, monkeypatch):
    from crashlens.operators import components

    written = []

    def counted(df, name):
        held = stored(df, name)
        written.append(held.count())
        return held

    monkeypatch.setattr(components, "stored", counted)
    pairs = [(i, i + 1) for i in range(0, 4000, 2)] + [(i, i + 1) for i in range(5000, 5040)]
    got = dict(components.pair_components(spark.createDataFrame(pairs, "a long, b long"),
                                          "a", "b").collect())
    assert got == {n: n - n % 2 if n < 4000 else 5000 for pair in pairs for n in pair}
    assert sum(count > 1000 for count in written) <= 5  # links, two of pointers, two of results


def test_texts_are_filed_only_where_they_differ(spark):
    texts = ["ABCDEFGH", "ABXDEFGH", "ABCDEFGO", "ZZZZZZZZ", "ABXDEFG", "é😀CDEFKM", "éñCDEFKM"]
    got = linkage.differing_places(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert sorted((r.text, r.place) for r in got.collect()) == sorted([
        ("ABCDEFGH", 3), ("ABXDEFGH", 3), ("ABCDEFGH", 8), ("ABCDEFGO", 8), ("ABXDEFGH", 8),
        ("é😀CDEFKM", 2), ("éñCDEFKM", 2)])
    pairs = linkage.one_character_pairs(got.select("text"), "text").collect()
    assert sorted(tuple(r) for r in pairs) == [
        ("ABCDEFGH", "ABCDEFGO", 8), ("ABCDEFGH", "ABXDEFGH", 3), ("éñCDEFKM", "é😀CDEFKM", 2)]
