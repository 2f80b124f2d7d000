"""Explicit schema definitions. The library never infers schemas or resolves columns by position."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
TEXTS = ArrayType(TEXT)
EMBEDDING = ArrayType(FloatType())

EMBEDDING_SIZE = 768

# The catalog uses `series`, whereas requests, the registry and the vector store use `show`.
CONTENT_TYPES = {"movie": "movie", "series": "show"}
SHOW_TYPES = tuple(CONTENT_TYPES)


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields``, all nullable."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


CATALOG_RECORD = record(
    id=LONG,
    item_type=TEXT,
    show_type=TEXT,
    imdb_id=TEXT,
    tmdb_id=TEXT,
    title=TEXT,
    overview=TEXT,
    release_year=DOUBLE,
    original_title=TEXT,
    genres=ArrayType(record(id=TEXT, name=TEXT)),
    directors=TEXTS,
    cast_members=TEXTS,
    rating=LONG,
    runtime=DOUBLE,
    crawl_year=LONG,
    first_air_year=DOUBLE,
    last_air_year=DOUBLE,
    creators=TEXTS,
    season_count=DOUBLE,
    episode_count=DOUBLE,
)

TITLES = record(record(row_no=LONG), CATALOG_RECORD)

VIDEOS = record(
    video_id=TEXT,
    title=TEXT,
    extracted_title=TEXT,
    description=TEXT,
    category=TEXT,
    published_at=TIME,
    views=LONG,
    likes=LONG,
    favorites=LONG,
    comments_count=LONG,
    comments=TEXTS,
    thumbnail_url=TEXT,
    overall_time=TEXT,
    hours=LONG,
    minutes=LONG,
    seconds=LONG,
)

CHART_GLOBAL = record(
    week=DATE,
    category=TEXT,
    weekly_rank=LONG,
    show_title=TEXT,
    season_title=TEXT,
    weekly_hours_viewed=LONG,
    run_time=DOUBLE,
    weekly_views=DOUBLE,
    cumulative_weeks_in_top_10=LONG,
    is_staggered_launch=BOOLEAN,
    episode_launch_details=TEXT,
)

CHART_COUNTRIES = record(
    country_name=TEXT,
    country_code=TEXT,
    week=DATE,
    category=TEXT,
    weekly_rank=INT,
    show_title=TEXT,
    season_title=TEXT,
    cumulative_weeks_in_top_10=INT,
)

POPULAR_FEED = record(
    category=TEXT,
    list_rank=INT,
    show_title=TEXT,
    season_title=TEXT,
    hours_viewed_first_91_days=LONG,
    run_time=DOUBLE,
    views_first_91_days=LONG,
)

MOST_POPULAR = record(POPULAR_FEED, extraction_date=DATE)

CHART_FEED_LINES = record(
    line_id=LONG, job_id=TEXT, dataset=TEXT, line_no=LONG, line_text=TEXT
)

API_RESPONSES = record(
    response_id=LONG,
    job_id=TEXT,
    endpoint=TEXT,
    request_key=TEXT,
    page_cursor=TEXT,
    fetched_at=TIME,
    body=TEXT,
)

REC_REQUESTS = record(
    request_id=LONG,
    received_at=TIME,
    content_type=TEXT,
    search_text=TEXT,
    title=TEXT,
    genres=TEXT,
    cast_members=TEXT,
    directors=TEXT,
    overview=TEXT,
    episode_count=TEXT,
    season_count=TEXT,
    shown_titles=TEXTS,
    feedback=TEXT,
    feedback_vector=EMBEDDING,
)

PARAMETER = record(parameter_name=TEXT, parameter_value=TEXT)

MODEL_RUNS = record(
    job_id=TEXT,
    content_type=TEXT,
    model_name=TEXT,
    artifact_root=TEXT,
    model_path=TEXT,
    vectorizer_path=TEXT,
    scaler_path=TEXT,
    run_parameters=ArrayType(PARAMETER),
    created_at=TIME,
)

RUN_METRICS = record(
    job_id=TEXT,
    content_type=TEXT,
    metric_name=TEXT,
    metric_value=DOUBLE,
    created_at=TIME,
)

RUN_PARAMETERS = record(
    record(job_id=TEXT, content_type=TEXT), PARAMETER, created_at=TIME
)

EMBEDDED_LEDGER = record(id=TEXT, content_type=TEXT, parsed_timestamp=TIME)

CHUNK_METADATA = record(
    title=TEXT, chunk_index=INT, content_id=TEXT, chunk_text=TEXT, content_type=TEXT
)

CHUNK_VECTORS = record(chunk_id=TEXT, embedding=EMBEDDING, metadata=CHUNK_METADATA)

STORED_VECTORS = record(CHUNK_VECTORS, model=TEXT)

STOP_WORDS = record(word=TEXT)

INPUT_TABLES = {
    "titles": TITLES,
    "chart_global": CHART_GLOBAL,
    "chart_countries": CHART_COUNTRIES,
    "most_popular": MOST_POPULAR,
    "chart_feed_lines": CHART_FEED_LINES,
    "api_responses": API_RESPONSES,
    "rec_requests": REC_REQUESTS,
    "model_runs": MODEL_RUNS,
    "run_metrics": RUN_METRICS,
    "embedded_ledger": EMBEDDED_LEDGER,
    "chunk_vectors": CHUNK_VECTORS,
    "stop_words": STOP_WORDS,
}
