"""The detection rule catalogue.

One table drives everything rule-shaped in the library: the per-event flags,
the per-window hit counts, the weighted window evidence, the explaining
reasons, the breakdown labels and the published severity levels. Adding a
rule means adding one entry here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Substrings matched case-insensitively anywhere in the value.
POWERSHELL_NEEDLES = ("powershell",)
ENCODED_CMD_NEEDLES = ("-enc",)
OFFICE_PARENT_NEEDLES = ("winword", "excel", "outlook", "onenote")
SHELL_CHILD_NEEDLES = ("powershell", "cmd", "wscript", "cscript")
HACK_TOOL_NEEDLES = (
    "mimikatz", "sharpview", "psexec", "cobalt", "meterpreter",
    "rubeus", "seatbelt", "sharphound", "bloodhound",
)
ATTACK_SIGNATURE_NEEDLES = (
    "get-objectacl", "privilege::debug", "sekurlsa", "invoke-mimikatz",
    "lsadump", "net user /add", "whoami /all", "nltest",
)
# Lower-cased Signed values that mean "not signed".
UNSIGNED_VALUES = ("false", "0", "nan")
SUSPICIOUS_DLL_DIR_NEEDLES = ("\\temp\\", "\\appdata\\", "\\programdata\\")
LSASS_NEEDLES = ("lsass",)
TEMP_DIR_NEEDLES = ("\\temp\\",)

# A command line longer than this many characters is "long".
LONG_CMD_CHARS = 100

# Process paths under this prefix (case-sensitive) run in system context.
SYSTEM32_PREFIX = "C:\\Windows\\System32"

# Event type codes used by the rules and the window features.
EID_PROCESS_CREATE = 1
EID_NETWORK_CONNECT = 3
EID_IMAGE_LOAD = 7
EID_PROCESS_ACCESS = 10
EID_FILE_CREATE = 11
EID_DNS_QUERY = 22

# Readable labels for event type codes (Sysmon and Security channel).
EVENT_ID_LABELS = {
    1: "Process Create",
    3: "Network Conn",
    7: "Image Load",
    10: "Process Access",
    11: "File Create",
    12: "Registry",
    13: "Registry Set",
    22: "DNS Query",
    23: "File Delete",
    4656: "Object Access",
    4658: "Handle Close",
    4663: "File Obj Access",
    4673: "Privileged Svc",
    4688: "Process Create(Sec)",
    4689: "Process Exit",
    4690: "Handle Dup",
    5156: "Net Filter",
    5158: "Net Filter Bind",
}

SEVERITY_LEVELS = ("Critical", "High", "Medium")


@dataclass(frozen=True)
class Rule:
    """One detection rule and everything derived from it."""

    name: str              # short name; the flag is f_<name>, the count <name>_count
    label: str             # label in the rule breakdown report
    weight: float          # weight in the window rule score
    reason: str | None     # label when it explains a window; None: never a reason
    severity: str | None   # published severity level; None: no level

    @property
    def flag(self) -> str:
        return f"f_{self.name}"

    @property
    def count(self) -> str:
        return f"{self.name}_count"


# The ten rules in flag order.
RULES = (
    Rule("powershell", "PowerShell", 0.5, "PowerShell", "Medium"),
    Rule("encoded_cmd", "Encoded CMD", 1.0, "Encoded PowerShell", "High"),
    Rule("long_cmd", "Long Command", 0.0, None, "Medium"),
    Rule("office_spawn", "Office\u2192Shell", 1.0, "Office\u2192Shell", "High"),
    Rule("hack_tool", "Hack Tool", 1.0, "Hack Tool", "Critical"),
    Rule("attack_sig", "Attack Signature", 1.0, "Attack Signature", "Critical"),
    Rule("unsigned", "Unsigned Binary", 1.0, "Unsigned Binary", "High"),
    Rule("suspicious_dll", "Suspicious DLL", 1.0, "Suspicious DLL", "High"),
    Rule("lsass_access", "LSASS Access", 2.0, "LSASS Access", "Critical"),
    Rule("temp_write", "Temp Write", 1.0, "Temp Write", None),
)

RULES_BY_NAME = {r.name: r for r in RULES}
FLAG_COLUMNS = tuple(r.flag for r in RULES)
COUNT_COLUMNS = tuple(r.count for r in RULES)

# Order in which reasons are listed for a window (most telling first).
REASON_ORDER = (
    "encoded_cmd", "lsass_access", "hack_tool", "attack_sig", "office_spawn",
    "suspicious_dll", "temp_write", "unsigned", "powershell",
)
MAX_REASONS = 4
NO_REASON = "\u2014"
ANOMALY_REASON = "Behavioral deviation"

# Window severity grades on severity_score.
HIGH_AT = 12.0
MEDIUM_AT = 6.0

# Event-type counts of the window features: (column, event id).
EVENT_TYPE_COUNTS = (
    ("proc_create_count", EID_PROCESS_CREATE),
    ("network_conn_count", EID_NETWORK_CONNECT),
    ("image_load_count", EID_IMAGE_LOAD),
    ("proc_access_count", EID_PROCESS_ACCESS),
    ("file_create_count", EID_FILE_CREATE),
    ("dns_query_count", EID_DNS_QUERY),
)

# The anomaly model's 24 features, in model order.
MODEL_FEATURES = (
    "total_events",
    *(c for c, _ in EVENT_TYPE_COUNTS),
    *COUNT_COLUMNS,
    "unique_processes", "unique_parents", "unique_users",
    "avg_cmd_len", "max_cmd_len", "avg_proc_depth", "system_ctx_count",
)

WINDOW_SECONDS = 300
