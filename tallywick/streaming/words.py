"""Streaming jobs for text documents."""

from pyspark.sql import DataFrame

from tallywick.operators.words import add_counts, count_words_and_lines
from tallywick.sources.versions import MAX_PARTS, DraftVersion
from tallywick.streaming.base import StreamJob


class WordCountStream(StreamJob):
    """Maintain word counts over a stream of ``text`` rows.

    Counts are additive, so the stored table is the only state. Each batch writes only its own
    partial counts, which are periodically compacted.
    """

    def publish(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        draft.merge("counts", count_words_and_lines(batch_df), add_counts, MAX_PARTS)

    def read(self) -> DataFrame:
        """Return each word's total count and document frequency as ``(word, n, n_lines)``."""
        return self.store.read("counts", add_counts)
