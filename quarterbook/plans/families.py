"""The five account families of the income statement, as data.

Each family is a list of account codes, the report lines computed from them
(signed sums of accounts and of earlier lines) and the output columns of its
indicator table. The consolidated statement chains the families' lines.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Family:
    key: str
    dataset: str
    accounts: tuple[str, ...]
    formulas: tuple[tuple[str, dict], ...]
    output: tuple[str, ...]
    description: str = field(default="", compare=False)

    @property
    def columns(self) -> tuple[str, ...]:
        return ("entity_id", "period") + self.output


PLAN_RESULT = Family(
    key="r1", dataset="plan_result",
    accounts=("311", "312", "313", "32", "411", "414"),
    formulas=(
        ("premiums", {"311": 1, "312": 1, "313": 1, "32": 1}),
        ("claims", {"411": 1, "414": 1}),
        ("plan_result", {"premiums": 1, "claims": -1}),
    ),
    output=("premiums", "claims", "plan_result"),
    description="earned premiums minus net claims",
)

OTHER_OPERATING = Family(
    key="r2", dataset="other_operating_result",
    accounts=("331", "332", "333", "34", "441", "442"),
    formulas=(
        ("other_operating", {"331": 1, "332": 1, "333": 1, "34": 1, "441": -1, "442": -1}),
    ),
    output=("acct_331", "acct_332", "acct_333", "acct_34", "acct_441", "acct_442", "other_operating"),
    description="other operating revenues minus other operating expenses",
)

OPERATING_ADJUSTMENT = Family(
    key="r3", dataset="operating_adjustment",
    accounts=("314", "315", "443", "43", "46", "415", "416"),
    formulas=(
        ("operating_adjustment", {"314": 1, "315": 1, "443": -1, "43": -1, "46": -1, "415": -1, "416": -1}),
    ),
    output=("operating_adjustment",),
    description="two operating revenue accounts minus five expense accounts",
)

FINANCIAL_EQUITY = Family(
    key="r4", dataset="financial_equity_result",
    accounts=("35", "36", "45", "47"),
    formulas=(
        ("net_financial", {"35": 1, "45": -1}),
        ("equity_result", {"36": 1, "47": -1}),
        ("financial_equity_total", {"net_financial": 1, "equity_result": 1}),
    ),
    output=("acct_35", "acct_45", "net_financial", "acct_36", "acct_47", "equity_result",
            "financial_equity_total"),
    description="net financial result and equity result",
)

TAXES_PROFIT_SHARING = Family(
    key="r5", dataset="taxes_profit_sharing",
    accounts=("6111", "6112", "6119", "612"),
    formulas=(
        ("taxes", {"6111": 1, "6112": 1, "6119": 1}),
        ("profit_sharing", {"612": 1}),
        ("tax_total", {"taxes": 1, "profit_sharing": 1}),
    ),
    output=("acct_6111", "acct_6112", "acct_6119", "taxes", "acct_612", "profit_sharing", "tax_total"),
    description="income taxes and profit sharing",
)

FAMILIES: tuple[Family, ...] = (PLAN_RESULT, OTHER_OPERATING, OPERATING_ADJUSTMENT,
                                FINANCIAL_EQUITY, TAXES_PROFIT_SHARING)
FAMILY_BY_KEY = {f.key: f for f in FAMILIES}
FAMILY_BY_DATASET = {f.dataset: f for f in FAMILIES}

# Lines of the consolidated statement, computed after every family's lines.
STATEMENT_FORMULAS: tuple[tuple[str, dict], ...] = (
    ("gross_result", {"plan_result": 1, "other_operating": 1}),
    ("operating_result", {"gross_result": 1, "operating_adjustment": 1}),
    ("pretax_result", {"operating_result": 1, "net_financial": 1, "equity_result": 1}),
    ("net_result", {"pretax_result": 1, "tax_total": -1}),
)

# The consolidated statement's measures, in report order.
STATEMENT_MEASURES: tuple[str, ...] = (
    "premiums", "claims", "plan_result",
    "acct_331", "acct_332", "acct_333", "acct_34", "acct_441", "acct_442",
    "gross_result", "operating_result", "net_financial", "equity_result", "pretax_result",
    "acct_6111", "acct_6112", "acct_6119", "acct_612", "net_result",
)

# The headline lines of the statement, for compact outputs.
STATEMENT_HEADLINE: tuple[str, ...] = (
    "premiums", "claims", "plan_result", "gross_result", "operating_result", "pretax_result", "net_result",
)

# Accounts counted by the operating-result job: earned premiums and account 41.
EARNED_PREMIUM_ACCOUNTS: tuple[str, ...] = ("311", "312", "32")
OPERATING_COST_ACCOUNT = "41"

# Defaults of the enrichment job: the years and accounts it keeps.
ENRICHMENT_YEARS: tuple[int, ...] = (2023, 2024, 2025)
ENRICHMENT_ACCOUNTS: tuple[str, ...] = ("311", "3117", "3119", "41")

# How many quarters each family's window keeps, and over how many years it looks.
WINDOW_QUARTERS = 12
LOOKBACK_YEARS = 5


def statement_accounts(families=FAMILIES) -> tuple[str, ...]:
    return tuple(a for f in families for a in f.accounts)


def statement_formulas(families=FAMILIES) -> tuple[tuple[str, dict], ...]:
    return tuple(line for f in families for line in f.formulas)


def account_weights(line: str) -> dict[str, int]:
    """How often each account counts in a line of the statement, all lines in between resolved.

    The line is the sum of the accounts times their weights.
    """
    formulas = dict(statement_formulas() + STATEMENT_FORMULAS)
    weights: dict[str, int] = {}
    open_parts = [(line, 1)]
    while open_parts:
        part, sign = open_parts.pop()
        if part in formulas:
            open_parts += [(inner, sign * factor) for inner, factor in formulas[part].items()]
        else:
            weights[part] = weights.get(part, 0) + sign
    return weights
