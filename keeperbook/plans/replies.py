"""Command parsing and reply formatting for the lookup bot."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.functions import formatting
from keeperbook.functions.times import to_utc_date
from keeperbook.operators.joins import skew_join
from keeperbook.plans.profiles import CLASSES, TOTAL_COUNT_COLUMN, TYPE_COUNT_COLUMNS

REWARDS_COMMAND = "rewards"
STATS_COMMAND = "stats"

# The message must start with the command. Only spaces, tabs, CR and LF separate words.
_COMMAND_PATTERN = (
    rf"\A\$({REWARDS_COMMAND}|{STATS_COMMAND})(?:\z|[ \t\r\n]+([^ \t\r\n]*))"
)

_REWARDS_TEMPLATE = "Your wallet has earned %s tokens as of %s 23:59:59 UTC"


class _ReportLine(NamedTuple):
    label: str
    column: str
    style: Callable[[Column], Column]


def _statistic_lines(
    measure: str, formatter: Callable[[Column], Column]
) -> list[_ReportLine]:
    descriptions = {
        "avg_daily": "average day",
        "best": "best day",
        "worst": "worst day",
    }
    return [
        _ReportLine(
            f"{reward_class}, {description}",
            f"{statistic}_{label}_{measure}",
            formatter,
        )
        for label, reward_class in CLASSES.items()
        for statistic, description in descriptions.items()
    ]


_REPORT_SECTIONS = {
    "General": [
        _ReportLine("First day", "first_keeper_day", formatting.plain),
        _ReportLine("Days keeping", "number_of_days_keeping", formatting.plain),
    ],
    "Rewards": _statistic_lines("reward", formatting.amount),
    "Percentage of time": _statistic_lines("pct_of_time", formatting.percentage),
    "Transactions": [
        _ReportLine("Confirmed in total", TOTAL_COUNT_COLUMN, formatting.count),
        *(
            _ReportLine(name, column, formatting.count)
            for name, column in TYPE_COUNT_COLUMNS.items()
        ),
        _ReportLine("Fees in SOL", "total_sol_burn", formatting.amount),
    ],
}


def format_rewards_messages(totals: DataFrame) -> DataFrame:
    """Format the total reward message for each wallet."""
    message = F.format_string(
        _REWARDS_TEMPLATE,
        formatting.amount(F.col("total_keeper_reward")),
        formatting.plain(F.col("as_of_date")),
    )
    return totals.select("keeper_address", message.alias("message"))


def format_stats_reports(profiles: DataFrame) -> DataFrame:
    """Format each wallet's 22 values as both a ``|``-delimited string and a labelled report."""
    values = [
        line.style(F.col(line.column))
        for lines in _REPORT_SECTIONS.values()
        for line in lines
    ]
    template = "\n\n".join(
        "\n".join([title, *(f"  {line.label}: %s" for line in lines)])
        for title, lines in _REPORT_SECTIONS.items()
    )
    return profiles.select(
        "keeper_address",
        F.concat_ws("|", *values).alias("report_values"),
        F.format_string(template, *values).alias("report"),
    )


def parse_commands(messages: DataFrame) -> DataFrame:
    """Extract commands from messages, with ``keeper_address`` as written, or null if omitted."""
    content = F.col("content")
    return messages.where(
        content.startswith("$") & content.rlike(_COMMAND_PATTERN)
    ).select(
        "message_id",
        "channel_id",
        to_utc_date(F.col("sent_at")).alias("sent_date"),
        F.regexp_extract(content, _COMMAND_PATTERN, 1).alias("command"),
        F.nullif(F.regexp_extract(content, _COMMAND_PATTERN, 2), F.lit("")).alias(
            "keeper_address"
        ),
    )


def commands(messages: DataFrame) -> DataFrame:
    """Parse commands and deduplicate repeated deliveries."""
    return parse_commands(messages).distinct()


def answer(
    requests: DataFrame, totals: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Add ``found`` and ``reply`` to commands. An unknown wallet gets a null reply.

    ``profiles`` is only needed if there are stats commands.
    """
    replies = format_rewards_messages(totals).select(
        F.lit(REWARDS_COMMAND).alias("command"),
        "keeper_address",
        F.col("message").alias("reply"),
    )
    if profiles is not None:
        reports = format_stats_reports(profiles)
        replies = replies.union(
            reports.select(F.lit(STATS_COMMAND), "keeper_address", "report_values")
        )
    joined = skew_join(requests, replies, ["keeper_address", "command"], "left")
    return joined.select(
        *requests.columns, F.col("reply").isNotNull().alias("found"), "reply"
    )


def with_stats_replies(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``found``, ``report_values`` and the formatted report as ``reply`` to stats commands."""
    reports = format_stats_reports(profiles).withColumnRenamed("report", "reply")
    joined = skew_join(requests, reports, ["keeper_address"], "left")
    return joined.withColumn("found", F.col("reply").isNotNull())
