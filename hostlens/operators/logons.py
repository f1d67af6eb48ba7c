"""Which other hosts an attacker could use at once, as their user was logged on there.

Sessions last from seconds to weeks, so they are indexed by time cells of many
sizes: an hour, two hours, four, and so on. A session is covered by a few cells,
however long it is, and a moment lies in one cell of every size. Sessions open
at a moment are thus found by an equality join on user and cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions import canonical_host

HOUR = 3600
# Cells of 2 ** 0 to 2 ** 20 hours; the largest spans 1970 to 2089.
SIZES = 20


def _hour(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / (HOUR * 1_000_000))


def covering_cells(first: Column, last: Column) -> Column:
    """The fewest ``size, cell`` that cover the hours ``first`` to ``last``."""
    def of_size(size: Column) -> Column:
        width = F.pow(F.lit(2.0), size)
        begin, end = F.ceil(first / width), F.floor((last + 1) / width)
        odd = lambda cell: cell.bitwiseAND(F.lit(1)) == 1
        cell = lambda number: F.struct(size.alias("size"), number.cast("long").alias("cell"))
        return F.array_compact(F.array(F.when((begin < end) & odd(begin), cell(begin)),
                                       F.when((begin < end) & odd(end), cell(end - 1))))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(SIZES)), of_size))


def cells_of(time: Column) -> Column:
    """The cell of every size that holds a moment."""
    return F.transform(F.sequence(F.lit(0), F.lit(SIZES)), lambda size: F.struct(
        size.alias("size"), F.floor(_hour(time) / F.pow(F.lit(2.0), size)).cast("long").alias("cell")))


def user_key(name: str) -> Column:
    """User names are compared in lower case and without white space around them."""
    return F.regexp_replace(F.lower(name), r"^\s+|\s+$", "")


def open_sessions_at_tool_use(detected: DataFrame, sessions: DataFrame) -> DataFrame:
    """``user_name, host, event_time, sessions, other_hosts`` of every use of a hacking tool.

    Lists uses whose user had sessions open on other hosts at that moment.
    System accounts and unknown users and hosts are left out. A session without
    an end is open for good; one that ends before it starts never is.
    """
    uses = (detected.where("f_hack_tool")
            .select(user_key("_user").alias("user_name"), canonical_host(F.col("_host")).alias("host"), "event_time")
            .where(r"user_name != 'unknown' and not startswith(user_name, 'nt authority\\') and host != 'unknown'").distinct())
    last = F.coalesce(_hour(F.col("logoff_at")), F.lit((1 << SIZES) - 1))
    opened = (sessions.where("logon_at is not null and user_name is not null and hostname is not null "
                             "and (logoff_at is null or logoff_at > logon_at)")
              .select(user_key("user_name").alias("user_name"), canonical_host(F.col("hostname")).alias("other"), "logon_at", "logoff_at",
                      F.inline(covering_cells(_hour(F.col("logon_at")), last)))
              .where("other != 'unknown'"))
    met = (uses.select("*", F.inline(cells_of(F.col("event_time")))).join(opened, ["user_name", "size", "cell"])
           .where("host != other and logon_at <= event_time and (logoff_at is null or event_time < logoff_at)"))
    return met.groupBy("user_name", "host", "event_time").agg(
        F.count("*").alias("sessions"), F.array_sort(F.collect_set("other")).alias("other_hosts"))
