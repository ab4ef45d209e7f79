"""Cohort labels, member-list file names and transaction types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three investment strategies and ten risk levels that form the 30 cohorts.
STRATEGIES = ["Core", "Core Plus", "Active"]
RISK_LEVELS = [10, 20, 30, 40, 50, 60, 70, 80, 90, 100]

# Canonical spellings of ledger transaction types.
TXN_TYPES = ["Deposit", "Withdrawal", "Fee", "Buy", "Sell", "Dividend", "Tax", "Transfer"]

_LABEL = r"^(.*) (\S*)$"
_MEMBER_FILE = r"^members_(.+)_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def label_strategy(label: Column) -> Column:
    """Everything before the last space of a cohort label."""
    return F.when(label.rlike(_LABEL), F.regexp_extract(label, _LABEL, 1))


def label_risk_level(label: Column) -> Column:
    """The integer after the last space of a cohort label (NULL when not an integer)."""
    return F.when(label.rlike(_LABEL), F.regexp_extract(label, _LABEL, 2)).try_cast("int")


def member_file_strategy(file_name: Column) -> Column:
    return F.when(file_name.rlike(_MEMBER_FILE), F.regexp_extract(file_name, _MEMBER_FILE, 1))


def member_file_risk_level(file_name: Column) -> Column:
    return F.when(file_name.rlike(_MEMBER_FILE), F.regexp_extract(file_name, _MEMBER_FILE, 2)).try_cast("int")


def member_file_date(file_name: Column) -> Column:
    raw = F.when(file_name.rlike(_MEMBER_FILE), F.regexp_extract(file_name, _MEMBER_FILE, 3))
    return F.try_to_date(raw, "yyyy-MM-dd")


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (tabs and newlines included)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def canonical_txn_type(txn_type: Column) -> Column:
    """Canonical spelling of a transaction type, ignoring case and surrounding space; NULL if unknown."""
    names = F.create_map(*[F.lit(x) for name in TXN_TYPES for x in (name.lower(), name)])
    return names[F.lower(strip_space(txn_type))]  # a CASE would strip the text anew for each name


def is_txn_type(txn_type: Column, *names: str) -> Column:
    """True when the type matches one of ``names`` ignoring case and surrounding space."""
    return F.lower(strip_space(txn_type)).isin([n.lower() for n in names])
