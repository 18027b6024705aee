"""Reading rating and catalogue files out of a folder of zip archives, as numbered lines.

The archives are listed with the ``binaryFile`` source (one row per archive) and each is opened
in a ``mapInPandas`` task, which streams the wanted members line by line and yields Arrow
batches of bounded size, so no member is ever held whole as lines. A zip archive cannot be split,
so the unit of parallelism is the archive: many archives are read in parallel, and a very large
dataset should be packed as many archives (or converted once to parquet).

Members are chosen by name: a member is read when its base name is one of ``members``
(e.g. ``ratings.dat`` or ``movies.dat``), whatever folder it sits in inside the archive.
Lines split on ``\\n``; a carriage return stays on its line for the parsers.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.session import ship_package

LINES_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
# Lines per Arrow batch handed back to Spark.
BATCH_LINES = 65536


def _member_lines(members: tuple[str, ...], batch_lines: int):
    def read(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in archive.infolist():
                        if info.is_dir() or info.filename.rsplit("/", 1)[-1] not in members:
                            continue
                        with archive.open(info) as fh:
                            text = io.TextIOWrapper(fh, encoding="utf-8", errors="replace", newline="\n")
                            numbers, lines = [], []
                            for number, line in enumerate(text, start=1):
                                numbers.append(number)
                                lines.append(line[:-1] if line.endswith("\n") else line)
                                if len(lines) >= batch_lines:
                                    yield pd.DataFrame({"archive": path, "member": info.filename, "line_no": numbers, "line": lines})
                                    numbers, lines = [], []
                            if lines:
                                yield pd.DataFrame({"archive": path, "member": info.filename, "line_no": numbers, "line": lines})

    return read


def archive_lines(
    spark: SparkSession, folder: str, members: tuple[str, ...], pattern: str = "*.zip", batch_lines: int = BATCH_LINES
) -> DataFrame:
    """Every line of the named members of every archive under ``folder``: ``archive, member, line_no, line``."""
    ship_package(spark)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    # One archive per task: spread the archives before they are opened.
    count = archives.select("path").count()
    spread = archives.repartition(max(1, count), "path")
    return spread.mapInPandas(_member_lines(tuple(members), batch_lines), LINES_SCHEMA)


def rating_lines_of(lines: DataFrame) -> DataFrame:
    """Archive lines as feed lines (``file, line_no, line``), the file named ``archive!member``."""
    return lines.select(F.concat_ws("!", "archive", "member").alias("file"), "line_no", "line")


def catalogue_lines_of(lines: DataFrame) -> DataFrame:
    """Archive lines of one catalogue member as ``line_no, line``."""
    return lines.select("line_no", "line")
