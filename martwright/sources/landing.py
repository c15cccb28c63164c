"""A landing zone for local copies of source files, keyed by source URL."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from martwright.sources.folders import Folder
from martwright.sources.formats import write_csv
from martwright.sources.literals import create_literal_df


class LandingZone:
    """Splits archived tables back into their source files so that exports can run on them."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._paths: dict[str, str] = {}

    def unpack(self, df: DataFrame, url_column: str, urls: Sequence[str]) -> None:
        """Write each URL's rows unchanged to its own partition, in one pass without a shuffle."""
        folder = self._folder.new_folder("parquet") / "files"
        file_ids_df = create_literal_df(
            folder.spark, enumerate(urls), f"file int, {url_column} string"
        )
        # Safe to broadcast: one row per URL, from a list already in driver memory.
        indexed_df = df.join(broadcast(file_ids_df), url_column).drop(url_column)
        indexed_df.write.partitionBy("file").parquet(folder.path)
        for name in folder.subfolders():
            self._paths[urls[int(name.removeprefix("file="))]] = (folder / name).path

    def add_parquet(self, df: DataFrame, url: str) -> None:
        """Land a DataFrame as Parquet, superseding any previous file for the URL."""
        self._paths[url] = (self._folder.new_folder("parquet") / "file").path
        df.write.parquet(self._paths[url])

    def add_csv(self, df: DataFrame, url: str) -> None:
        """Land a DataFrame as CSV with a header, superseding any previous file for the URL."""
        self._paths[url] = (self._folder.new_folder("csv") / "file").path
        write_csv(df, self._paths[url])

    def withdraw(self, urls: Iterable[str]) -> None:
        """Unregister these URLs without deleting their files."""
        for url in urls:
            self._paths.pop(url, None)

    def locate(self, url: str) -> str:
        """Return the Spark-readable path of the landed file for a URL."""
        if url not in self._paths:
            raise FileNotFoundError("no such file has landed")
        return self._paths[url]
