"""Detection rules: ten per-event flags, the event rule score and alerts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens import catalog as C
from hostlens.functions import contains_any


def _eid(n: int) -> Column:
    # Null-safe equality: a null ID fails the test without making the flag
    # null, and the comparison can still be pushed into the Parquet reader.
    return F.col("event_id").eqNullSafe(F.lit(n))


def rule_flags(strict_signature: bool = False) -> dict[str, Column]:
    """The ten flag expressions over normalised columns, in catalogue order.

    ``strict_signature`` makes the unsigned-binary rule require evidence of
    a bad signature instead of also firing when signature data is missing.
    """
    proc, parent, cmd = F.col("_process"), F.col("_parent"), F.col("_cmd")
    signed = F.lower(F.col("signed"))
    status = F.lower(F.col("signature_status"))
    if strict_signature:
        # Evidence only: an explicit unsigned value or a signature status
        # that is present and not valid. Missing data does not fire.
        unsigned = (F.coalesce(signed.isin("false", "0"), F.lit(False))
                    | F.coalesce(status != "valid", F.lit(False)))
    else:
        unsigned = (
            signed.isNull()
            | signed.isin(*C.UNSIGNED_VALUES)
            | status.isNull()
            | ~status.contains("valid")
        )
    flags = {
        "powershell": contains_any(proc, C.POWERSHELL_NEEDLES),
        "encoded_cmd": contains_any(cmd, C.ENCODED_CMD_NEEDLES),
        "long_cmd": F.coalesce(F.length(cmd) > C.LONG_CMD_CHARS, F.lit(False)),
        "office_spawn": contains_any(parent, C.OFFICE_PARENT_NEEDLES)
        & contains_any(proc, C.SHELL_CHILD_NEEDLES),
        "hack_tool": contains_any(proc, C.HACK_TOOL_NEEDLES),
        "attack_sig": contains_any(cmd, C.ATTACK_SIGNATURE_NEEDLES),
        "unsigned": _eid(C.EID_PROCESS_CREATE) & F.coalesce(unsigned, F.lit(True)),
        "suspicious_dll": _eid(C.EID_IMAGE_LOAD)
        & contains_any(F.col("_image_loaded"), C.SUSPICIOUS_DLL_DIR_NEEDLES),
        "lsass_access": _eid(C.EID_PROCESS_ACCESS)
        & contains_any(F.col("_target_image"), C.LSASS_NEEDLES),
        "temp_write": _eid(C.EID_FILE_CREATE)
        & contains_any(F.col("_target_filename"), C.TEMP_DIR_NEEDLES),
    }
    return {rule.flag: flags[rule.name] for rule in C.RULES}


def detect_events(events: DataFrame, strict_signature: bool = False) -> DataFrame:
    """Add the ten ``f_*`` flags, ``rule_score`` (true flags) and ``is_alert``.

    One projection: the flags, score and alert mark all evaluate inside one
    generated code stage, with no shuffle. No row is dropped.
    """
    flagged = events.withColumns(rule_flags(strict_signature))
    score = sum((F.col(f).cast("long") for f in C.FLAG_COLUMNS), F.lit(0).cast("long"))
    # A filter on alerts stops at the first rule that hits, and stays small
    # enough to be compiled; one on the sum makes all tests for every event.
    alert = reduce(or_, (F.col(f) for f in C.FLAG_COLUMNS))
    return flagged.withColumns({"rule_score": score, "is_alert": alert})
