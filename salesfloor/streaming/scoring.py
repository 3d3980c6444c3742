"""Streaming model inference on feature rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesfloor.models.productivity import ProductivityModel
from salesfloor.settings import ASSOCIATE_DAY_KEYS, PREDICTION_COLUMN, ROW_ID_COLUMNS
from salesfloor.streaming.arrivals import FileStreamSource

PREDICTION_SCHEMA = (
    "goal_row bigint, report_row bigint, business_date date, store_number string, "
    "sales_associate string, predicted double"
)


def score_feature_stream(
    spark: SparkSession,
    source: FileStreamSource,
    schema: StructType | str,
    model: ProductivityModel,
    output_folder: str,
) -> StreamingQuery:
    """Append one prediction per input row. Fail fast if ``schema`` is missing a model input.

    Scoring is stateless, and Spark's file sink commits each batch exactly once.
    """
    scored_df = model.predict(source.read(spark, schema)).select(
        *ROW_ID_COLUMNS, *ASSOCIATE_DAY_KEYS, PREDICTION_COLUMN
    )
    return source.start(
        scored_df.writeStream.format("parquet").option("path", f"{output_folder}/data"),
        output_folder,
    )


def read_predictions(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the predictions that :func:`score_feature_stream` has committed so far."""
    return spark.read.schema(PREDICTION_SCHEMA).parquet(f"{output_folder}/data")
