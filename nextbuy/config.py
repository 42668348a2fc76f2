"""Study parameters.

Defaults are the values of the original repeat-purchase study; every rule
threshold is a parameter so the same jobs can run on other data.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class StudyConfig:
    # Time split: history is start < day < cutoff, future is day >= cutoff.
    history_start: dt.date = dt.date(2019, 5, 1)
    cutoff: dt.date = dt.date(2020, 3, 1)

    # Abnormal-buyer rules (each flags the whole customer).
    min_days: int = 2  # fewer distinct purchase days than this -> flagged
    heavy_rate: float = 1.5  # orders per active day above this ...
    heavy_days: int = 30  # ... over more active days than this -> flagged
    high_rate: float = 1.9  # orders per active day above this -> flagged
    max_line_qty: int = 25  # any line above this quantity -> flagged
    max_day_qty: int = 25  # any day's summed quantity above this -> flagged

    # Periodic buyers: at least this many active weeks, gap spread <= max.
    periodic_min_weeks: int = 4
    periodic_max_std: float = 0.0
    periodic_std_eps: float = 1e-9

    # Time steps are runs of this many observed purchase days.
    days_per_step: int = 5

    # Clusters per scored measure.
    k_revenue: int = 4
    k_frequency: int = 3
    k_qty: int = 2

    # Label histogram bin width in days.
    label_bin_width: int = 5

    # Train/test split.
    test_fraction: float = 0.3
    seed: int = 42
    validation_fraction: float = 0.2

    # Training budget and early stopping.
    max_iter: int = 100
    min_delta: float = 0.02
    patience: int = 50
    max_depth: int = 5
    step_size: float = 0.1

    # Evaluation: band upper edges (inclusive), band for negative predictions,
    # hit tolerance in days and the long-wait tail.
    band_edges: tuple[int, ...] = field(default=(15, 30, 60, 90))
    negative_band: int = 4
    tolerance: int = 5
    tail: int = 90

    def measure_ks(self) -> dict[str, int]:
        return {"revenue": self.k_revenue, "frequency": self.k_frequency, "qty": self.k_qty}


DEFAULT = StudyConfig()
