"""Explicit table schemas. No job uses schema inference, and all columns are nullable."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_TIME = TimestampType()
_NUMBER = DoubleType()
_COUNT = LongType()
_VECTOR = ArrayType(FloatType())


def _schema(*columns: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type, metadata={"comment": comment})
            for name, data_type, comment in columns
        ]
    )


POLL_RESPONSES = _schema(
    ("poll_id", _COUNT, "Unique number of the landed response"),
    ("feed_id", _COUNT, "The feed that asked"),
    ("airflow_run_id", _TEXT, "The scheduled poll, shared by its retries"),
    ("ingestion_timestamp", _TIME, "When the attempt was made"),
    ("metals", _TEXT, "The symbols asked for, separated by commas"),
    ("http_status", IntegerType(), "Status of the response, null after a timeout"),
    ("body", _TEXT, "The response, meant to be a JSON object"),
)

PRICE_MESSAGES = _schema(
    ("message_id", _COUNT, "Unique number, rising with arrival within a partition"),
    ("topic_partition", IntegerType(), "Partition of the topic"),
    ("broker_time", _TIME, "When the message arrived"),
    ("payload", _TEXT, "The message, meant to be a JSON object"),
)

RAW_PRICES = _schema(
    ("event_id", _TEXT, "Given at load; rows that share it are copies"),
    ("metal", _TEXT, "Symbol, such as XAU"),
    ("price_usd", _NUMBER, "Spot price in US dollars"),
    ("api_timestamp", _TIME, "The provider's quote time"),
    ("ingestion_timestamp", _TIME, "Time of the poll, which all time logic uses"),
    ("processed_at", _TIME, "When the row was loaded"),
    ("airflow_run_id", _TEXT, "The scheduled poll that fetched the price"),
)

ENRICHED_ANALYSIS = _schema(
    ("run_id", _TEXT, "The analysis run that the answer belongs to"),
    ("run_at", _TIME, "When the run wrote its rows"),
    ("question", _TEXT, "What was asked"),
    ("answer", _TEXT, "What was answered, or N/A"),
    ("data_window_start", _TIME, "First poll time that the run saw"),
    ("data_window_end", _TIME, "Last poll time that the run saw"),
)

MODEL_REPLIES = _schema(
    ("run_id", _TEXT, "The analysis run; rows that share it are copies"),
    ("run_at", _TIME, "When the model replied"),
    ("reply", _TEXT, "The model's whole text, meant to be numbered items"),
    ("data_window_start", _TIME, "First poll time that the run saw"),
    ("data_window_end", _TIME, "Last poll time that the run saw"),
)

CONTEXT_VECTORS = _schema(
    ("event_id", _TEXT, "The price row that was embedded; unique"),
    ("metal", _TEXT, "That row's symbol"),
    ("ingestion_timestamp", _TIME, "That row's poll time"),
    ("embedding", _VECTOR, "Embedding of that row's text line"),
)

ANALYSIS_QUESTIONS = _schema(
    ("question_no", _COUNT, "Position in the list, from 1"),
    ("question", _TEXT, "What every run asks"),
)

QUESTION_VECTORS = _schema(
    ("topic", _TEXT, "A question's topic, or 'all' for the questions joined"),
    ("embedding", _VECTOR, "Embedding in the space of the context vectors"),
)

# Tables written by the jobs also include lineage columns, populated where known.
STORED_PRICES = StructType(
    RAW_PRICES.fields
    + _schema(("message_id", _COUNT, "The message that was loaded")).fields
)

STORED_ANALYSIS = StructType(
    ENRICHED_ANALYSIS.fields
    + _schema(
        ("question_no", _COUNT, "Position of the question in its run"),
        ("figure", _NUMBER, "The number behind a computed answer"),
    ).fields
)

STORED_REPLIES = StructType(
    MODEL_REPLIES.fields
    + _schema(
        ("prompt", _TEXT, "What the model was given"),
        ("retrieved_ids", _TEXT, "The price rows in the prompt, nearest first"),
    ).fields
)

STORED_VECTORS = StructType(
    CONTEXT_VECTORS.fields
    + _schema(
        ("price_usd", _NUMBER, "That row's price"),
        (
            "session_pct_change",
            _NUMBER,
            "Its six-hour change when it was embedded, unrounded",
        ),
        ("load_no", IntegerType(), "The load after which it was embedded"),
    ).fields
)

QUARANTINE = _schema(
    ("message_id", _COUNT, "The message that was not used"),
    ("broker_time", _TIME, "When it arrived"),
    ("reason", _TEXT, "Why it was not used"),
    ("metal", _TEXT, "The metal that it names, or UNKNOWN"),
    ("payload", _TEXT, "The message, unchanged"),
)

STORED_SPIKES = _schema(
    ("event_id", _TEXT, "The price row that spiked"),
    ("metal", _TEXT, "Its symbol"),
    ("ingestion_timestamp", _TIME, "Its poll time"),
    ("price_usd", _NUMBER, "Its price"),
    ("pct_change", _NUMBER, "Change from the metal's previous price, unrounded"),
)
