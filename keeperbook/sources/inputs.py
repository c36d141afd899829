"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from keeperbook.session import configure
from keeperbook.sources import schemas


class Inputs:
    """Reads each input table from its ``NAME.parquet`` file or directory under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = folder

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def keeper_transactions(self) -> DataFrame:
        """Read the append-only history from earlier loads, including duplicate and malformed rows."""
        return self._read("keeper_transactions", schemas.KEEPER_TRANSACTIONS)

    def chain_instructions(self) -> DataFrame:
        """Read the unfiltered instruction feed."""
        return self._read("chain_instructions", schemas.CHAIN_INSTRUCTIONS)

    def api_responses(self) -> DataFrame:
        """Read landed instruction API responses, one row per attempt."""
        return self._read("api_responses", schemas.API_RESPONSES)

    def chat_messages(self) -> DataFrame:
        """Read all chat messages received by the lookup bot."""
        return self._read("chat_messages", schemas.CHAT_MESSAGES)

    def reward_rates(self) -> DataFrame:
        """Read the manually maintained rate schedule for the two daily reward pools."""
        return self._read("reward_rates", schemas.REWARD_RATES)

    def stored_objects(self) -> DataFrame:
        """Read the object store listing."""
        return self._read("stored_objects", schemas.STORED_OBJECTS)

    def token_transfers(self) -> DataFrame:
        """Read token transfers between the treasury and wallets, in both directions."""
        return self._read("token_transfers", schemas.TOKEN_TRANSFERS)
