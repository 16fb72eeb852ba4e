"""Join images to labels stored in separate files, using record position as the join key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, first, isnull, when

from pixelweir.domain import IMAGES_FOLDER, OK
from pixelweir.functions.labels import to_class_index
from pixelweir.operators import partitioning
from pixelweir.operators.partitioning import (
    join_narrow_table,
    repartition_evenly,
    repartition_by_key,
    with_group_sums,
)
from pixelweir.tables import accepted, publish, select_rejected

SHARD_KEY = ["split", "shard_id"]
POSITION_KEY = [*SHARD_KEY, "place"]


@dataclass(frozen=True)
class Labelled:
    """Valid examples with ``image``, ``target`` and ``label``, plus rejected rows with a reason.

    ``at_most`` returns an upper bound on the number of examples without reading their images.
    """

    examples: DataFrame
    rejects: DataFrame
    at_most: Callable[[], int]

    @property
    def keys(self) -> list[str]:
        """The key columns that identify the source of an example or rejected row."""
        return self.rejects.drop("status").columns

    def of_split(self, split: str) -> "Labelled":
        in_split = col("split") == split
        return Labelled(
            self.examples.filter(in_split), self.rejects.filter(in_split), self.at_most
        )

    def for_scoring(self, *columns: str) -> DataFrame:
        """Select the keys, ``columns`` and ``image`` of the examples in balanced partitions.

        Large inputs are hash-partitioned by key. If an upstream join has already partitioned them
        that way, they are not shuffled again.
        """
        df = self.examples.select(*self.keys, *columns, "image")
        max_rows = self.at_most()
        if max_rows <= partitioning.MAX_BROADCAST_ROWS:
            return repartition_evenly(df)
        return repartition_by_key(df, self.keys, max_rows)

    def quarantine(self, path: str) -> DataFrame:
        """Write the rejected rows to a table and return the valid examples."""
        publish(self.rejects, path)
        return self.examples


def join_by_position(vectors_df: DataFrame, label_folder: str) -> Labelled:
    """Join the vectors in each shard's image file and label file on ``place``.

    ``vectors_df`` is a stored table of ``split``, ``shard_id``, ``folder``, ``place``, ``image``
    and ``target``. An invalid vector is null but keeps its position, and a null ``place`` marks
    an unreadable part of a file.

    A missing vector misaligns all subsequent ones, so a shard is rejected entirely if its two
    files differ in length or were not fully read. This validation uses only keys and labels,
    and no step requires a whole shard in one task.
    """
    vectors_df = vectors_df.filter(col("folder").isin(IMAGES_FOLDER, label_folder))
    is_image = col("folder") == IMAGES_FOLDER
    positions_df = vectors_df.groupBy(*POSITION_KEY).agg(
        F.sum(when(is_image, 1).otherwise(-1)).alias("surplus"),
        bool_or(is_image & (col("status") == OK)).alias("has_image"),
        first("target", ignorenulls=True).alias("target"),
    )
    shard_sums = {
        "shard_surplus": col("surplus"),
        "unread": isnull("place").cast("int"),
    }
    status = (
        when(col("unread") > 0, "unreadable_shard")
        .when(col("shard_surplus") != 0, "uneven_shard")
        .when(col("surplus") != 0, "no_partner")
        .when(~col("has_image"), "bad_image")
        .when(isnull("target"), "bad_label")
        .otherwise(OK)
    )
    validated_df = (
        with_group_sums(positions_df, SHARD_KEY, "place", shard_sums)
        .select(*POSITION_KEY, "target", status.alias("status"))
        .checkpoint()
    )
    images_df = vectors_df.filter(is_image).select(*POSITION_KEY, "image")
    n_positions = validated_df.count()
    if n_positions > partitioning.MAX_BROADCAST_ROWS:
        images_df = repartition_by_key(images_df, POSITION_KEY, n_positions)
    joined_df = join_narrow_table(
        images_df, accepted(validated_df), POSITION_KEY, at_most=n_positions
    )
    examples_df = joined_df.withColumn("label", to_class_index("target"))
    return Labelled(
        examples_df, select_rejected(validated_df, *POSITION_KEY), lambda: n_positions
    )
