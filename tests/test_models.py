"""Evaluate the models on held-out companies, recomputing metrics independently of siteroll."""

import json
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from siteroll.models.activities import activity_from_name_model, predict_divisions
from siteroll.models.cities import city_profile_clusters, cluster_cities
from siteroll.models.closure_risk import closure_risk_model, score_closure_risk
from siteroll.models.headcount import headcount_model
from siteroll.models.sole_proprietors import mei_model
from siteroll.models.training import TEST, split
from siteroll.period import DEFAULT_EXTRACT_DATE
from siteroll.sources.registry import Registry
from siteroll.storage.tables import StoredTable
from tests.builders import cnpj, collect_sorted, site, table, write_registry


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def load_recorded_metrics(output_dir) -> dict:
    (metrics_path,) = output_dir.glob("training-*/measures.json")
    return json.loads(metrics_path.read_text())


def test_headcount_model_beats_size_class_mean_baseline(spark, sample_dir, tmp_path):
    scores = headcount_model(spark, sample_dir, tmp_path).toPandas()
    sites = read(sample_dir, "estabelecimentos").merge(
        read(sample_dir, "empresas"), how="left"
    )
    labeled = scores.merge(sites, on="cnpj").dropna(subset="observed")
    labeled = labeled.assign(
        log=np.log1p(labeled.observed), size_class=labeled.porte.str.upper()
    )
    train = labeled[labeled.split == "train"]
    test = labeled[labeled.split == "test"]
    class_means = test.size_class.map(train.groupby("size_class").log.mean()).fillna(
        train.log.mean()
    )
    rmse, baseline_rmse = (
        np.sqrt(((x - test.log) ** 2).mean())
        for x in (np.log1p(test.predicted), class_means)
    )
    assert len(scores) == len(sites) and rmse <= 0.95 * baseline_rmse
    assert load_recorded_metrics(tmp_path) == pytest.approx(
        {"test_rows": len(test), "log_rmse": rmse, "baseline_log_rmse": baseline_rmse}
    )
    assert PipelineModel.load(str(next(tmp_path.glob("training-*/model")))).stages


def test_closure_risk_meets_auc_threshold_on_test_split(spark, sample_dir, tmp_path):
    test = (
        closure_risk_model(spark, sample_dir, tmp_path)
        .where("split = 'test'")
        .toPandas()
    )
    positive_scores, negative_scores = (
        test.risk[test.label == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.62
    assert load_recorded_metrics(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.002
    )


def test_closure_risk_has_no_leakage_from_status_or_test_labels(
    spark, messy_dir, tmp_path
):
    registry = Registry.from_parquet(spark, messy_dir)
    relabeled_status = F.when(split() == TEST, "BAIXADA").otherwise(F.col("situacao"))
    relabeled_registry = registry.with_tables(
        estabelecimentos=registry.sites.withColumn("situacao", relabeled_status)
    )
    before, after = (
        dict(
            collect_sorted(
                score_closure_risk(source, tmp_path, DEFAULT_EXTRACT_DATE),
                "cnpj",
                "risk",
            )
        )
        for source in (registry, relabeled_registry)
    )
    assert before == pytest.approx(after) and all(
        0 <= risk <= 1 for risk in before.values()
    )


def test_closure_labels_require_three_years_of_history(spark, tmp_path):
    def make_closed_site(company, opening_date, days_open):
        closure_date = (
            days_open
            and (pd.Timestamp(opening_date) + pd.Timedelta(days=days_open)).date()
        )
        return site(
            company,
            data_inicio_ativ=opening_date,
            situacao="BAIXADA",
            data_situacao=closure_date,
        )

    sites = [
        *(
            make_closed_site(2, "2021-10-12", 1095),
            make_closed_site(3, "2021-10-12", 1096),
        ),
        *(
            make_closed_site(4, "2021-10-13", 5),
            make_closed_site(5, "2020-01-01", -1),
            make_closed_site(6, "2020-01-01", None),
        ),
        *(site(7, data_inicio_ativ="20200101"), site(10)),
    ]
    scores = closure_risk_model(spark, write_registry(tmp_path, estabelecimentos=sites))
    labels = [label for _, label in collect_sorted(scores, "cnpj", "label")]
    assert labels == [1, 0, None, None, None, 0, None]


def test_mei_model_beats_name_heuristic_baseline(spark, sample_dir, tmp_path):
    companies = read(sample_dir, "empresas")
    scores = mei_model(spark, sample_dir, tmp_path).toPandas().merge(companies)
    test = scores[scores.split == "test"].dropna(subset="label")
    baseline_predictions = test.razao_social.str.contains(r"...\d{3}.\d{3}", na=False)
    f1, baseline_f1 = (
        2 * (predictions * test.label).sum() / (predictions.sum() + test.label.sum())
        for predictions in (test.predicted, baseline_predictions)
    )
    assert len(scores) == len(companies) and f1 > baseline_f1
    assert (scores.predicted == (scores.probability >= 0.5)).all()
    assert load_recorded_metrics(tmp_path) == pytest.approx(
        {"test_rows": len(test), "f1": f1, "baseline_f1": baseline_f1}
    )


@pytest.mark.parametrize(
    ("job", "rows", "score"),
    [
        (headcount_model, "estabelecimentos", "predicted"),
        (mei_model, "empresas", "probability"),
    ],
)
def test_models_score_every_row_of_messy_data(spark, messy_dir, job, rows, score):
    scores = job(spark, messy_dir).toPandas()[score]
    assert len(scores) == len(read(messy_dir, rows))
    assert np.isfinite(scores).all() and (scores >= 0).all()


def test_trade_name_model_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    scores = activity_from_name_model(spark, sample_dir, tmp_path).toPandas().dropna()
    train = scores[scores.split == "train"]
    test = scores[scores.split == "test"]
    error_rate = (test.predicted_division != test.division).mean()
    baseline_error_rate = (test.division != train.division.mode()[0]).mean()
    assert (
        error_rate <= 0.6 * baseline_error_rate
        and scores.confidence.between(0, 1).all()
    )
    assert load_recorded_metrics(tmp_path) == pytest.approx(
        {
            "test_rows": len(test),
            "error_rate": error_rate,
            "baseline_error_rate": baseline_error_rate,
        }
    )


def test_predict_divisions_uses_training_labels_and_ignores_case(spark, tmp_path):
    examples = {
        2: ("PADARIA SOL", "1000001"),
        3: ("PADARIA LUA", "1000002"),
        4: ("OFICINA SOL", "4500001"),
        5: ("1234 ★", "4500001"),
        10: ("oficina   sol", "9900001"),
        11: ("INÉDITO", "990001"),
    }
    sites = [
        site(n, nome_fantasia=name, cnae_fiscal=code)
        for n, (name, code) in examples.items()
    ]
    scores = collect_sorted(
        predict_divisions(table(spark, "estabelecimentos", sites), tmp_path)
    )
    assert [row[:4] for row in scores[2:]] == [
        (cnpj(4), "train", "45", "45"),
        (cnpj(10), "test", "99", "45"),
        (cnpj(11), "test", None, "10"),
    ]
    assert scores[2][4] == scores[3][4]


def test_rarest_token_in_large_vocabulary_determines_prediction(spark, tmp_path):
    tokens = ["".join(letters) for letters in product("ABCDEFGHIJK", repeat=4)]
    names = [" ".join(tokens[start::100]) for start in range(100)]
    examples = [(name, code) for name in names for code in ("1000001", "4500001")]
    examples += [("LOJA", "1000001"), ("LOJA", "1000001"), ("RARÍSSIMA", "4500001")]
    sites = [
        site(2, n, nome_fantasia=row[0], cnae_fiscal=row[1])
        for n, row in enumerate(examples)
    ]
    sites += [site(10, nome_fantasia="Raríssima"), site(11, nome_fantasia="Inédita")]
    scores = predict_divisions(table(spark, "estabelecimentos", sites), tmp_path)
    test_predictions = collect_sorted(
        scores.where("split = 'test'"), "cnpj", "predicted_division"
    )
    assert len(tokens) > 10_000 and test_predictions == [
        (cnpj(10), "45"),
        (cnpj(11), "10"),
    ]


def test_city_clusters_are_compact_and_centroids_are_saved(spark, sample_dir, tmp_path):
    cities = city_profile_clusters(spark, sample_dir, tmp_path).toPandas()
    cities = cities.set_index("cod_municipio")
    sites = read(sample_dir, "estabelecimentos")
    active_sites = sites[sites.situacao.str.lower() == "ativa"]
    counts = pd.crosstab(active_sites.cod_municipio, active_sites.cnae_fiscal.str[:2])
    counts = counts[counts.sum(axis=1) >= 5]
    assert cities.sites.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(cities.sites, axis=0).loc[cities.index]
    centroids = profiles.groupby(cities.cluster).mean()
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert squared_distances[range(len(cities)), cities.cluster] == pytest.approx(
        cities.distance.to_numpy()
    )
    assert (squared_distances.argmin(axis=1) == cities.cluster).mean() >= 0.95
    assert (
        cities.distance.sum()
        <= 0.9 * ((profiles - profiles.mean()) ** 2).sum(axis=0).sum()
    )
    saved_centroids_df = StoredTable(spark, tmp_path / "tables/cluster_profiles").read()
    for cluster, division, share in collect_sorted(saved_centroids_df):
        assert share == pytest.approx(centroids.loc[cluster, division])


@pytest.mark.parametrize("cities", ["", "1", "12"])
def test_clustering_handles_fewer_profiles_than_clusters(spark, cities):
    sites = [
        site(int(city), branch, cod_municipio=city)
        for city in cities
        for branch in range(5)
    ]
    clustered_df, _ = cluster_cities(table(spark, "estabelecimentos", sites))
    assert collect_sorted(clustered_df) == [(city, 5, 0, 0.0) for city in cities]
