"""Read delivery folders from a file system."""

from pyspark.sql import SparkSession

from kerbstone.deliveries.parsing import Deliveries
from kerbstone.operators.reshape import aggregate, derive_columns
from kerbstone.preset import DELIVERY_FILES
from kerbstone.sources.files import Folder, escape_glob
from kerbstone.sources.locate import list_files
from kerbstone.sources.workspace import checkpoint_df


def scan_deliveries(spark: SparkSession, root: str) -> Deliveries:
    """Return the file listing and numbered CSV lines for each immediate subfolder of ``root``.

    Large files are read in multiple input splits. Lines are numbered within each split, then offset by the
    cumulative line count of the preceding splits.
    """
    relative_path = f"substr(path, {len(Folder(spark, root).qualified_path()) + 2})"
    files = checkpoint_df(
        list_files(spark, root)
        .selectExpr("url", f"split({relative_path}, '/', 2) AS steps")
        .filter("size(steps) = 2")
        .selectExpr(
            "url",
            "monotonically_increasing_id() AS file_id",
            "steps[0] AS delivery",
            "steps[1] AS file_path",
        )
    )
    lines = checkpoint_df(
        spark.read.text(
            escape_glob(root), recursiveFileLookup=True, pathGlobFilter="*.{csv,CSV}"
        ).selectExpr(
            "_metadata.file_path AS url",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    splits = derive_columns(
        aggregate(lines, ["url", "split"], size="count(*)", last_serial="max(serial)"),
        last_line="sum(size) OVER (PARTITION BY url ORDER BY split)",
    )
    numbered_lines = lines.join(splits.join(files, "url"), ["url", "split"]).selectExpr(
        "file_id", "last_line - (last_serial - serial) AS line_no", "line_text"
    )
    return Deliveries(files.select(*DELIVERY_FILES.columns), numbered_lines)
