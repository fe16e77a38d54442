"""A changelog of team box scores that lets downstream aggregates retract corrected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.ranking import latest_per_key
from courtcast.schemas import TEAM_GAME_KEY, TEAM_GAME_LOGS, select_fields
from courtcast.sources.batch_tables import HashBuckets, KeyedTable
from courtcast.sources.folders import Folder


class GameChangelog:
    """Tracks the latest record for each team and game, keeping only the given ``columns``.

    Posting a batch returns change records: ``sign`` is 1 for a new current row and -1 for the row
    it supersedes. Duplicate and stale records produce no changes. Any sum over the current rows
    can thus be maintained from the changes alone, even if a game moves to another season.
    """

    def __init__(self, folder: Folder, columns: Sequence[str], buckets: HashBuckets):
        self._values = [name for name in columns if name not in TEAM_GAME_KEY]
        schema = select_fields(TEAM_GAME_LOGS, columns).add(
            "former", select_fields(TEAM_GAME_LOGS, self._values)
        )
        self.games = KeyedTable(folder, schema, TEAM_GAME_KEY, buckets)

    def post(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the batch's new and updated records, and return the signed change records."""
        key = list(TEAM_GAME_KEY)
        values = F.struct(*self._values)
        previous = F.col("former")
        existing_df = self.games.read(before=batch_id, matching=batch_df.select(*key))
        updates_df = (
            latest_per_key(batch_df, key)
            .join(existing_df.select(*key, values.alias("former")), key, "left")
            .filter(previous.isNull() | (F.col("fetched_at") > previous["fetched_at"]))
        )
        changes = F.array(
            values.withField("sign", F.lit(1)), previous.withField("sign", F.lit(-1))
        )
        return (
            self.games.upsert(updates_df, batch_id)
            .select(*key, F.inline(changes))
            .dropna(subset="sign")
        )
