"""Settings shared by every job: chain constants, rule weights and tiers, model and report sizes.

All analytic settings live in one frozen object so a run can be reproduced from its arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# Chain constants of the deployment the bundled tables describe: the exchange contract that
# emits fills, the topic of its fill event, and the cash (collateral) token.
EXCHANGE_CONTRACT = "0x5e11e7c0a57ab1e5ca1ef00d0b5e55edfa11ed01"
FILL_TOPIC = "0xdce31ca20daef11582fa009ba77219e96ebea066d811bd7125a881425910bf4d"
CASH_TOKEN = "0xc011a7e2a1c0ffee5eedbeefcafe000000001234"

# Rule tiers: (lower bound, factor) pairs, checked top-down with ">=", the first match wins;
# the last value applies when nothing matches.
CONCENTRATION_TIERS = ((0.95, 1.0), (0.8, 0.8), (0.5, 0.4))
CONCENTRATION_FLOOR = 0.05
TRADE_SIZE_TIERS = ((20000.0, 1.0), (5000.0, 0.7), (1000.0, 0.3))
TRADE_SIZE_FLOOR = 0.05
# Wallet age in whole days from first deposit to first trade: (upper bound, factor) with "<=".
WALLET_AGE_TIERS = ((1, 1.0), (7, 0.75), (30, 0.35))
WALLET_AGE_FLOOR = 0.05
WALLET_AGE_UNKNOWN = 0.4
# Distinct markets traded: exactly one scores 1.0, then (upper bound, factor) with "<=".
MARKET_COUNT_SINGLE = 1.0
MARKET_COUNT_TIERS = ((3, 0.7), (10, 0.3))
MARKET_COUNT_FLOOR = 0.05
# Entry timing: hours between a trade and its market's resolution, (upper bound, factor) with "<".
ENTRY_TIMING_TIERS = ((2, 1.0), (12, 0.8), (48, 0.5))
ENTRY_TIMING_FLOOR = 0.05


@dataclass(frozen=True)
class Weights:
    """Weights of the five rule factors in the rule score."""

    timing: float = 0.30
    concentration: float = 0.25
    size: float = 0.20
    age: float = 0.15
    markets: float = 0.10


@dataclass(frozen=True)
class ScoringConfig:
    """How rule and model scores become one global score and a flag."""

    threshold: float = 0.5
    weights: Weights = field(default_factory=Weights)
    rule_share: float = 0.6
    model_share: float = 0.4
    # The timing factor the scoring code uses in place of real entry timing: the whole-population
    # run and the single-wallet lookup use different constants.
    coded_timing: float = 0.5
    lookup_timing: float = 0.05
    # Signal and alert cut-offs.
    critical_score: float = 0.85
    rules_fire: float = 0.65
    model_fires: float = 0.85


@dataclass(frozen=True)
class ForestConfig:
    """Isolation forest settings: tree count, per-tree sample size and seed."""

    trees: int = 200
    sample: int = 256
    seed: int = 42


@dataclass(frozen=True)
class ChainConfig:
    """Which logs are fills and which transfers are deposits."""

    exchange: str = EXCHANGE_CONTRACT
    fill_topic: str = FILL_TOPIC
    cash_token: str = CASH_TOKEN


@dataclass(frozen=True)
class LoadConfig:
    """Sizes of the loading jobs."""

    min_history_usdc: float = 50.0
    backfill_cap: int = 50_000
    backfill_days: int = 7
    rebuild_days: int = 30
    rebuild_cap: int = 100_000
    live_lookback_blocks: int = 100
    gap_blocks: int = 2_000
    gap_resume_blocks: int = 1_000


SCORING = ScoringConfig()
FOREST = ForestConfig()
CHAIN = ChainConfig()
LOADS = LoadConfig()

# Default as-of time of the bundled tables: the end of their trading span.
DEFAULT_AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)
