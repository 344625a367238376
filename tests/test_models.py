"""Test ML models and approximate search for holdout quality, recall against exact search, and reproducibility."""

import json
import random
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from karatline.jobs.language_models import embedding_model, onnx_embedding
from karatline.models import embeddings
from karatline.models.answer_topics import classify_answers, find_shifted_answers
from karatline.models.clusters import cluster_vectors
from karatline.models.spike_forecast import (
    forecast_spikes,
    build_spike_examples,
    train_spike_model,
)
from karatline.models.sql import EMBEDDED_PRICES, FORECAST_LABELS
from karatline.models.vector_index import (
    VectorIndex,
    query_indexed_retrieval,
    query_similar_history,
)
from karatline.models.vector_store import VectorStore, query_refresh_vector_store
from karatline.operators.frames import create_literal_df
from karatline.plans.retrieval import sql as retrieval_sql
from karatline.plans.retrieval.lines import price_line
from karatline.plans.retrieval.search import (
    query_retrieve_nearest_lines,
    filter_usable_vectors,
)
from karatline.queries import discover_queries
from karatline.rules import DEFAULT_QUESTIONS, TOPICS
from karatline.sources.dataset import Dataset, read_table
from karatline.sources.tables import DatePartitionedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    data_files,
    make_df,
    collect_rows,
    run_sql,
    settings,
    tick,
)
from tests.tiny_encoder import write_tiny_encoder


def local(df):
    return df.toArrow().to_pandas()


def to_matrix(column):
    return np.stack(column.to_numpy()).astype(float)


def same_metal_similarity_margin(vectors_pdf):
    """Return the mean cosine similarity of same-metal pairs minus that of cross-metal pairs."""
    points = to_matrix(vectors_pdf["embedding"])
    metals = vectors_pdf["metal"].fillna("").to_numpy()
    similarities = points @ points.T
    same_metal = metals[:, None] == metals
    return (
        similarities[same_metal & ~np.eye(len(points), dtype=bool)].mean()
        - similarities[~same_metal].mean()
    )


@pytest.mark.parametrize(
    "name",
    [
        "text_vectors",
        "indexed_retrieval",
        "similar_history",
        "vector_clusters",
        "answer_topic_model",
        "spike_forecast",
        "market_factor",
    ],
)
def test_empty_dataset_returns_no_rows(spark, empty, name):
    assert collect_rows(discover_queries()[name](spark, empty)) == []


def test_text_vectors_are_normalized_grouped_by_metal_and_reproducible(
    spark, odd, tmp_path
):
    prices_df = read_table(spark, odd, "raw_prices")
    vectors_pdf = (
        local(embeddings.write_text_vectors(prices_df, str(tmp_path / "one")))
        .set_index("event_id")
        .sort_index()
    )
    assert (
        vectors_pdf.index.is_unique and same_metal_similarity_margin(vectors_pdf) > 0.05
    )
    assert np.linalg.norm(to_matrix(vectors_pdf["embedding"]), axis=1) == pytest.approx(
        1, abs=1e-4
    )

    saved_encoder = embeddings.LineEncoder.load(str(tmp_path / "one" / "model"))
    reencoded_df = saved_encoder(
        prices_df.select("event_id", price_line().alias("line")).distinct()
    )
    refitted_df = embeddings.write_text_vectors(
        prices_df.repartition(5), str(tmp_path / "two")
    )
    for df in (reencoded_df, refitted_df):
        aligned_pdf = local(df).set_index("event_id").loc[vectors_pdf.index]
        assert np.array_equal(
            to_matrix(aligned_pdf["embedding"]), to_matrix(vectors_pdf["embedding"])
        )


def test_word2vec_stores_usable_vectors_for_every_row_and_question(
    spark, odd, tmp_path
):
    prices_df = read_table(spark, odd, "raw_prices")
    store = Dataset(spark, str(tmp_path))
    embeddings.embed_with_word2vec(prices_df, DEFAULT_QUESTIONS, store)

    lines_df = filter_usable_vectors(store["context_vectors"])
    questions_pdf = local(filter_usable_vectors(store["question_vectors"]))
    assert_same_rows(
        lines_df.select("event_id"), prices_df.select("event_id").distinct()
    )
    assert sorted(questions_pdf["topic"]) == sorted([*TOPICS, "all"])
    assert np.linalg.norm(
        to_matrix(questions_pdf["embedding"]), axis=1
    ) == pytest.approx(1, abs=1e-4)
    assert same_metal_similarity_margin(local(lines_df)) > 0


def test_word2vec_retrieves_gold_prices_for_gold_question(spark, sample, tmp_path):
    store = Dataset(spark, str(tmp_path))
    embeddings.embed_with_word2vec(
        read_table(spark, sample, "raw_prices"), DEFAULT_QUESTIONS, store
    )
    retrieved_pdf = local(query_retrieve_nearest_lines(spark, store.folder))
    assert set(retrieved_pdf["metal"][retrieved_pdf["topic"] == "momentum"]) == {"XAU"}


@pytest.mark.parametrize("model", ["tf-idf", "word2vec"])
def test_embeddings_reflect_digit_changes_and_are_independent_of_partitioning(
    spark, tmp_path, model
):
    fit_network = partial(
        embeddings.NetworkEncoder.fit, store=Dataset(spark, str(tmp_path))
    )
    fit = embeddings.LineEncoder.fit_tf_idf if model == "tf-idf" else fit_network
    line = "Time: 2025-03-01 08:05:09.120000+00:00 | Metal: XAU | Price: $3101.25 | Change: 0.125%"
    edits = [
        ("", ""),
        (":05:", ":06:"),
        (":09.", ":10."),
        ("120000", "120001"),
        (".25 ", ".26 "),
        (" 0.1", " -0.1"),
    ]
    lines_df = create_literal_df(
        spark,
        "number int, line string",
        enumerate(line.replace(*edit) for edit in edits),
    )
    vectors, refitted_vectors = (
        sorted(collect_rows(fit(lines_df.repartition(num_partitions))(lines_df)))
        for num_partitions in (1, 5)
    )
    assert (
        len({tuple(vector) for _, vector in vectors}) == len(edits)
        and vectors == refitted_vectors
    )


@pytest.mark.parametrize("dataset", ["odd", "sample"])
def test_refresh_stores_each_price_once_in_shared_embedding_space(
    request, spark, dataset
):
    data_dir = request.getfixturevalue(dataset)
    store_table = query_refresh_vector_store(spark, data_dir).toArrow()
    assert_matches_sql(store_table, data_dir, EMBEDDED_PRICES, ignoring=["embedding"])
    pdf = store_table.to_pandas()
    distinct_lines_pdf = pdf.round({"price_usd": 2}).drop_duplicates(
        ["metal", "ingestion_timestamp", "price_usd"]
    )
    assert len(np.unique(to_matrix(pdf["embedding"]), axis=0)) >= 0.99 * len(
        distinct_lines_pdf
    )
    load1_pdf, load2_pdf = (
        pdf[pdf["load_no"] == load_no].sample(1000, replace=True, random_state=0)
        for load_no in (1, 2)
    )
    similarities = (
        to_matrix(load1_pdf["embedding"]) @ to_matrix(load2_pdf["embedding"]).T
    )
    same_metal = load1_pdf["metal"].to_numpy()[:, None] == load2_pdf["metal"].to_numpy()
    assert similarities[same_metal].mean() - similarities[~same_metal].mean() > 0.05


def test_refresh_appends_only_missing_rows_using_saved_encoder(
    spark, tmp_path, monkeypatch
):
    store = VectorStore(Dataset(spark, str(tmp_path)))
    initial_rows = [tick("a", "XAU", 100.0, at(0))]
    assert (
        store.refresh(make_df(spark, "raw_prices", initial_rows), DEFAULT_QUESTIONS)
        == 1
    )
    files_before = data_files(store.lines.path)["2025-03-01"]
    prices_df = make_df(
        spark,
        "raw_prices",
        [
            *initial_rows,
            tick("b", "XAU", 55.0, at(5)),
            tick("late", "XAU", 50.0, at(-5)),
        ]
        * 2,
    )
    monkeypatch.delattr(embeddings.NetworkEncoder, "fit")
    with monkeypatch.context() as patch, pytest.raises(AttributeError, match="append"):
        patch.delattr(DatePartitionedTable, "append")
        store.refresh(prices_df, DEFAULT_QUESTIONS)

    assert [store.refresh(prices_df, DEFAULT_QUESTIONS) for _ in range(2)] == [2, 0]
    changes_df = store.lines.read(spark).select("event_id", "session_pct_change")
    assert_same_rows(changes_df, [("a", 0.0), ("b", 10.0), ("late", 0.0)])
    assert files_before < data_files(store.lines.path)["2025-03-01"]
    assert_same_rows(store.retrieve(at(360)).select("event_id"), [("a",), ("b",)])


def embed_as_origin(lines):
    """Encode each row as its Spark partition ID and its row index within that partition."""
    row_position = F.array(
        F.spark_partition_id(), F.monotonically_increasing_id() % (1 << 33)
    )
    return lines.withColumn("embedding", row_position.cast("array<float>"))


def make_unclustered_prices(spark):
    """Build 240 prices over ten days, each appearing twice, shuffled so every partition contains all days."""
    rows = [
        tick(f"e{hour}", ("XAU", "XAG", "XAU")[hour % 3], 1.0 + hour, at(hours=hour))
        for hour in range(240)
    ]
    return make_df(spark, "raw_prices", random.Random(0).sample(rows * 2, 480))


def assert_vector_file_layout(table_dir):
    """Assert there are few files, each holding consecutive vectors from its writer task, sorted by metal and time."""
    pdfs_by_path = {
        path: pq.read_table(path).to_pandas()
        for path in Path(table_dir).glob("*=*/*.parquet")
    }
    assert sum(map(len, pdfs_by_path.values())) == 240 and len(pdfs_by_path) < 20
    for path, pdf in pdfs_by_path.items():
        partition_ids, row_indices = to_matrix(pdf["embedding"]).T
        assert (
            set(partition_ids) == {int(path.name.split("-")[1])}
            and (np.diff(row_indices) == 1).all()
        )
        assert pdf.set_index(
            ["metal", "ingestion_timestamp"]
        ).index.is_monotonic_increasing


LAYOUTS = [{}, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_refresh_does_not_shuffle_or_sort_vectors(spark, tmp_path, layout):
    store = VectorStore(Dataset(spark, str(tmp_path)), embed_as_origin)
    with settings(spark, layout):
        assert store.refresh(make_unclustered_prices(spark), DEFAULT_QUESTIONS) == 240
    assert_vector_file_layout(store.lines.path)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_embedding_history_does_not_shuffle_or_sort_vectors(
    spark, tmp_path, monkeypatch, layout
):
    store = Dataset(spark, str(tmp_path))
    monkeypatch.setattr(embeddings.NetworkEncoder, "fit", lambda *_: embed_as_origin)
    with settings(spark, layout):
        embeddings.embed_with_word2vec(
            make_unclustered_prices(spark), DEFAULT_QUESTIONS, store
        )
    assert_vector_file_layout(store.path("context_vectors"))


def test_embed_session_supports_external_model(spark):
    encoder = embedding_model(
        lambda: lambda texts: [[float("XAG" in text), 1.0] for text in texts]
    )
    rows = [
        tick("old", "XAU", 1.0, at(-400)),
        tick("a", "XAU", 1.0, at(0)),
        tick("b", "XAG", 1.0, at(0)),
    ]
    vectors_df, query_vectors = embeddings.embed_session(
        make_df(spark, "raw_prices", rows * 2), at(0), DEFAULT_QUESTIONS, encoder
    )
    assert_same_rows(
        vectors_df.select("event_id", "embedding"),
        [("a", [0.0, 1.0]), ("b", [1.0, 1.0])],
    )
    assert query_vectors == {"all": [1.0, 1.0]}


def test_onnx_encoder_mean_pools_all_tokens_and_ignores_padding(spark, tmp_path):
    write_tiny_encoder(
        tmp_path, {"unknown": [9.0, 9.0], "XAU": [1.0, 0.0], "XAG": [0.0, 4.0]}
    )
    lines_df = create_literal_df(
        spark, "line string", [("XAU",), ("XAU XAU XAU XAG",)]
    ).coalesce(1)
    vectors_pdf = local(
        embedding_model(partial(onnx_embedding, str(tmp_path)))(lines_df)
    )
    assert to_matrix(vectors_pdf["embedding"]) == pytest.approx(
        np.array([[1.0, 0.0], [0.6, 0.8]])
    )


@pytest.mark.parametrize("dataset", ["odd", "sample"])
def test_indexed_retrieval_has_high_recall_against_exact_search(
    request, spark, dataset
):
    data_dir = request.getfixturevalue(dataset)
    exact_pdf = run_sql(
        data_dir, f"WITH {retrieval_sql.SCORED} FROM scored"
    ).to_pandas()
    retrieved_pdf = local(query_indexed_retrieval(spark, data_dir)).merge(
        exact_pdf, on=["topic", "event_id"], suffixes=("", "_true")
    )

    ranks = (
        retrieved_pdf.sort_values(["distance", "event_id"])
        .groupby("topic")["rank"]
        .agg(list)
    )
    assert list(ranks) == [list(range(1, 16))] * 6
    assert retrieved_pdf["distance"].to_numpy() == pytest.approx(
        retrieved_pdf["distance_true"]
    )
    kth_distances = exact_pdf.groupby("topic")["distance"].agg(
        lambda distances: distances.nsmallest(15).max()
    )
    assert (
        retrieved_pdf["distance_true"] <= retrieved_pdf["topic"].map(kth_distances)
    ).mean() >= 0.8


def test_search_scans_smaller_fraction_as_index_grows(spark, tmp_path, monkeypatch):
    read_leaves = VectorIndex.read_leaves
    scan_fractions = {}
    for size in (2_000, 20_000):
        points, index = np.random.default_rng(size).random((size, 3)), VectorIndex(
            str(tmp_path / str(size))
        )
        rows = [(str(i), None, None, point) for i, point in enumerate(points.tolist())]
        index.build(make_df(spark, "context_vectors", rows), size=3)

        def spy_read_leaves(*args, size=size):
            scan_fractions[size] = (
                scan_fractions.get(size, 0) + read_leaves(*args).count() / size
            )
            return read_leaves(*args)

        monkeypatch.setattr(VectorIndex, "read_leaves", spy_read_leaves)
        neighbour_ids = [
            int(row.event_id)
            for row in index.search(spark, {"middle": [0.5] * 3})
            .orderBy("rank")
            .collect()
        ]
        assert (
            neighbour_ids
            == np.linalg.norm(points - 0.5, axis=1).argsort()[:15].tolist()
        )
    assert scan_fractions[20_000] < min(0.1, scan_fractions[2_000] / 5)


def test_clustering_raises_when_not_converged(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr("karatline.models.clusters._MAX_PASSES", 0)
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_vectors(
            read_table(spark, odd, "context_vectors"), str(tmp_path / "centres")
        )


def test_small_index_returns_all_usable_vectors(spark, tmp_path):
    index = VectorIndex(str(tmp_path))
    unit_vector = [1.0] + [0.0] * 31
    rows = [
        ("b", None, None, unit_vector),
        ("a", None, None, unit_vector),
        ("c", None, None, []),
    ]
    index.build(make_df(spark, "context_vectors", rows))
    assert_same_rows(
        index.search(spark, {"all": [0.0] * 32}),
        [("all", 1, "a", 1.0), ("all", 2, "b", 1.0)],
    )


@pytest.mark.parametrize("dataset", ["odd", "sample"])
def test_similar_history_has_high_recall_against_exact_search(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    pdf = local(
        filter_usable_vectors(read_table(spark, data_dir, "context_vectors"))
    ).set_index("event_id")
    cutoff = pdf["ingestion_timestamp"].max() - pd.Timedelta(minutes=30)
    recent_pdf = pdf[pdf["ingestion_timestamp"] >= cutoff]
    history_pdf = pdf[pdf["ingestion_timestamp"] < cutoff]
    pairwise_diffs = to_matrix(recent_pdf["embedding"])[:, None] - to_matrix(
        history_pdf["embedding"]
    )
    exact_pdf = pd.DataFrame(
        np.linalg.norm(pairwise_diffs, axis=2), recent_pdf.index, history_pdf.index
    )

    matches = collect_rows(query_similar_history(spark, data_dir))
    assert sorted(row[:2] for row in matches) == [
        (query_id, rank)
        for query_id in sorted(recent_pdf.index)
        for rank in range(1, 16)
    ]
    assert all(
        distance == pytest.approx(exact_pdf.at[query_id, match_id])
        for query_id, _, match_id, distance in matches
    )
    kth_distances = exact_pdf.apply(
        lambda distances: distances.nsmallest(15).max(), axis=1
    )
    assert (
        np.mean(
            [
                exact_pdf.at[query_id, match_id] <= kth_distances[query_id]
                for query_id, _, match_id, _ in matches
            ]
        )
        >= 0.8
    )


@pytest.mark.parametrize("dataset", ["odd", "sample"])
def test_clustering_converges_and_is_independent_of_partitioning(
    request, spark, dataset, tmp_path
):
    vectors_df = read_table(spark, request.getfixturevalue(dataset), "context_vectors")
    clustered_df = cluster_vectors(vectors_df, str(tmp_path / "one"))
    pdf = local(
        clustered_df.join(
            filter_usable_vectors(vectors_df).select("event_id", "embedding"),
            "event_id",
            "full",
        )
    )
    points = to_matrix(pdf["embedding"])
    clusters = pdf["cluster"].to_numpy()
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(16)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert set(clusters) == set(range(16))
    assert pdf["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(pdf)), clusters], abs=1e-9
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert to_matrix(
        pd.read_parquet(tmp_path / "one").sort_values("cluster")["centre"]
    ) == pytest.approx(centroids)
    assert_same_rows(
        cluster_vectors(vectors_df.repartition(7), str(tmp_path / "two")), clustered_df
    )


def test_cluster_count_is_capped_at_distinct_vector_count(spark, tmp_path):
    rows = [(str(i), None, None, [float(i % 3)] * 32) for i in range(30)] + [
        ("odd", None, None, None)
    ]
    clustered_pdf = local(
        cluster_vectors(
            make_df(spark, "context_vectors", rows), str(tmp_path / "centres")
        )
    )
    assert (
        list(clustered_pdf["cluster"].value_counts()) == [10, 10, 10]
        and not clustered_pdf["distance"].any()
    )


def test_topic_model_is_accurate_on_holdout_runs_and_can_be_reloaded(
    spark, sample, tmp_path
):
    result_pdf = local(
        find_shifted_answers(
            read_table(spark, sample, "enriched_analysis"), str(tmp_path)
        )
    )
    accuracy = (result_pdf["asked_topic"] == result_pdf["predicted_topic"]).mean()

    assert set(result_pdf["run_id"].str[-1]) == {"0", "1", "2"} and accuracy >= 0.8
    assert json.loads((tmp_path / "quality.json").read_text())[
        "accuracy"
    ] == pytest.approx(accuracy)
    # Synthetic answer paired with the wrong question.
    shifted_df = create_literal_df(
        spark, "answer string, asked_topic string", [("Momentum is cooling.", "ratio")]
    )
    prediction = classify_answers(
        PipelineModel.load(str(tmp_path / "model")), shifted_df
    ).first()
    assert (prediction.predicted_topic, prediction.suspected_shift) == (
        "momentum",
        True,
    )


def test_topic_model_excludes_holdout_runs_from_training(spark, tmp_path):
    train_rows = [(f"run{i}9", at(0), "spike?", "zebra") for i in range(3)]
    holdout_rows = [(f"run{i}0", at(0), "ratio?", "zebra") for i in range(30)]
    skipped_rows = [
        ("run1", at(0), "ratio?", "N/A"),
        ("run1", at(0), "ratio?", None),
        ("run1", at(0), "other?", "zebra"),
    ]
    result_df = find_shifted_answers(
        make_df(
            spark, "enriched_analysis", train_rows + holdout_rows * 2 + skipped_rows
        ),
        str(tmp_path),
    )
    assert (
        collect_rows(result_df.select("predicted_topic", "suspected_shift"))
        == [("spike", True)] * 30
    )


def test_spike_forecast_covers_and_labels_second_half_of_history(spark, odd, tmp_path):
    forecast_df = forecast_spikes(read_table(spark, odd, "raw_prices"), str(tmp_path))
    assert_matches_sql(forecast_df, odd, FORECAST_LABELS, ignoring=["probability"])
    assert local(forecast_df)["probability"].between(0, 1).all()


def test_spike_model_coefficients_stay_non_negative_with_isolated_spike(spark):
    # A single isolated spike, with flat prices before and after it.
    rows = [
        tick(str(bucket), "XAU", 100.0 + (bucket >= 20), at(5 * bucket))
        for bucket in range(60)
    ]
    model = train_spike_model(build_spike_examples(make_df(spark, "raw_prices", rows)))
    session_spikes_coef, *other_coefs = model.stages[-1].coefficients
    assert session_spikes_coef > 0 and min(other_coefs) >= 0


def make_volatility_regimes(num_buckets):
    """Generate ticks for six metals that alternate between low- and high-volatility regimes."""
    rows = []
    for metal_index in range(6):
        rng, price = random.Random(metal_index), 100.0
        for bucket in range(num_buckets):
            price *= 1 + rng.gauss(
                0, 0.003 if (bucket + 40 * metal_index) // 100 % 2 else 0.0005
            )
            rows.append(
                tick(
                    f"{metal_index}.{bucket}", f"X{metal_index}", price, at(5 * bucket)
                )
            )
    return rows


def test_spike_forecast_beats_count_baseline_without_lookahead(spark, tmp_path):
    rows = make_volatility_regimes(400)
    cutoff = at(5 * 300)
    forecast_pdf = local(
        forecast_spikes(make_df(spark, "raw_prices", rows), str(tmp_path / "one"))
    )
    pos_scores, neg_scores = (
        forecast_pdf["probability"][forecast_pdf["spiked"] == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (pos_scores[:, None] > neg_scores).mean() + (
        pos_scores[:, None] == neg_scores
    ).mean() / 2
    metrics = json.loads((tmp_path / "one" / "quality.json").read_text())

    assert (forecast_pdf["bar_start"].min(), forecast_pdf["bar_start"].max()) == (
        at(5 * 200),
        at(5 * 393),
    )
    assert metrics["roc_auc"] == pytest.approx(roc_auc, abs=0.01)
    assert roc_auc > max(0.75, metrics["roc_auc_of_spike_count"])

    perturbed_rows = [
        (*row[:2], 50.0 + n % 2, *row[3:]) if row[4] >= cutoff else row
        for n, row in enumerate(rows)
    ]
    perturbed_pdf = local(
        forecast_spikes(
            make_df(spark, "raw_prices", perturbed_rows).repartition(3),
            str(tmp_path / "two"),
        )
    )
    joined_pdf = forecast_pdf[forecast_pdf["bar_start"] < cutoff].merge(
        perturbed_pdf, on=["metal", "bar_start"]
    )
    assert len(joined_pdf) == 600 and joined_pdf["probability_x"].equals(
        joined_pdf["probability_y"]
    )
