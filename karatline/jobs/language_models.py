"""Adapters for external models. A `Model` takes a DataFrame with a `prompt` column and adds a `reply` column."""

import json
from collections.abc import Callable, Iterator
from datetime import timedelta
from itertools import batched
from urllib.request import Request, urlopen

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = Callable[[DataFrame], DataFrame]
CompletionFn = Callable[[str], str]
EmbeddingFn = Callable[[list[str]], list[list[float]]]

# A low temperature keeps answers largely consistent for the same prices.
DEFAULT_TEMPERATURE = 0.1
_TEXTS_PER_REQUEST = 256
_REQUEST_TIMEOUT = timedelta(minutes=15)


def replay_model(replies: DataFrame) -> Model:
    """Return a model that replays the latest stored reply, for testing a run without a model server."""

    def add_replies(prompts: DataFrame) -> DataFrame:
        latest_row = (
            replies.orderBy(F.desc("run_at"), F.desc("run_id")).select("reply").first()
        )
        return prompts.withColumn(
            "reply", F.lit(latest_row.reply if latest_row else None).cast("string")
        )

    return add_replies


def completion_model(
    client_factory: Callable[[], CompletionFn], parallel_requests: int | None = None
) -> Model:
    """Return a model that requests completions from `parallel_requests` tasks (default: one per core).

    Each task calls `client_factory` once.
    """

    @F.pandas_udf("string")
    def generate_replies(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        complete = client_factory()
        for prompts in batches:
            yield prompts.map(complete)

    # Mark the UDF nondeterministic so Spark never plans a second call for the same prompt.
    completion_udf = generate_replies.asNondeterministic()

    def add_replies(prompts: DataFrame) -> DataFrame:
        num_partitions = (
            parallel_requests or prompts.sparkSession.sparkContext.defaultParallelism
        )
        return prompts.repartition(num_partitions).withColumn(
            "reply", completion_udf("prompt")
        )

    return add_replies


def _post_json(url: str, body: dict) -> dict:
    request = Request(
        url, json.dumps(body).encode(), {"Content-Type": "application/json"}
    )
    with urlopen(request, timeout=_REQUEST_TIMEOUT.total_seconds()) as response:
        return json.load(response)


def http_completion(
    url: str, model: str, temperature: float = DEFAULT_TEMPERATURE
) -> CompletionFn:
    """Return a client for the OpenAI-compatible `/v1/chat/completions` endpoint at `url`.

    A failed request fails its task, which Spark then retries.
    """

    def complete(prompt: str) -> str:
        body = {
            "model": model,
            "temperature": temperature,
            "messages": [{"role": "user", "content": prompt}],
        }
        return _post_json(url, body)["choices"][0]["message"]["content"]

    return complete


def embedding_model(
    client_factory: Callable[[], EmbeddingFn],
) -> Callable[[DataFrame], DataFrame]:
    """Return an encoder that adds an `embedding` for each `line`, computed on the executors.

    Each task calls `client_factory` once.
    """

    @F.pandas_udf("array<float>")
    def generate_embeddings(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        embed = client_factory()
        for lines in batches:
            yield pd.Series(
                [
                    vector
                    for texts in batched(lines, _TEXTS_PER_REQUEST)
                    for vector in embed(list(texts))
                ]
            )

    embedding_udf = generate_embeddings.asNondeterministic()
    return lambda df: df.withColumn("embedding", embedding_udf("line"))


def http_embedding(url: str, model: str) -> EmbeddingFn:
    """Return a client for the OpenAI-compatible `/v1/embeddings` endpoint at `url`."""

    def embed(texts: list[str]) -> list[list[float]]:
        results = _post_json(url, {"model": model, "input": texts})["data"]
        return [
            result["embedding"]
            for result in sorted(results, key=lambda result: result["index"])
        ]

    return embed


def onnx_embedding(folder: str) -> EmbeddingFn:
    """Run a sentence encoder inside the task, from `model.onnx` and `tokenizer.json` in a folder on each executor.

    Unlike a server, this scales with the cluster. A text's vector is the mean over all its
    tokens, at unit length. Needs the packages onnxruntime and tokenizers.
    """
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{folder}/tokenizer.json")
    tokenizer.no_truncation()
    tokenizer.enable_padding()
    options = onnxruntime.SessionOptions()
    # Use a single thread because Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(f"{folder}/model.onnx", options)

    def embed(texts: list[str]) -> list[list[float]]:
        encodings = tokenizer.encode_batch(texts)
        inputs = {
            "input_ids": np.array([encoding.ids for encoding in encodings]),
            "token_type_ids": np.array([encoding.type_ids for encoding in encodings]),
            "attention_mask": np.array(
                [encoding.attention_mask for encoding in encodings]
            ),
        }
        token_embeddings = session.run(
            None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
        )[0]
        pooled = (token_embeddings * inputs["attention_mask"][:, :, None]).sum(axis=1)
        return (pooled / np.linalg.norm(pooled, axis=1, keepdims=True)).tolist()

    return embed
