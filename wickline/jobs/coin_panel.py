"""Panel data for modelling coin prices with stock indices or other coins as predictors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import Instant
from wickline.models.selection import NUM_FOLDS
from wickline.operators import panels
from wickline.operators.bars import close_series, filter_bars
from wickline.operators.blocks import BACKWARD, FORWARD
from wickline.operators.layout import Layout
from wickline.operators.rows import draw, drop_incomplete, random_split
from wickline.schemas import BAR_CURRENCY, INTRADAY
from wickline.scratch import materialize

COIN = ("symbol",)
Period = tuple[Instant, Instant]


def select_coin_bars(silver_df: DataFrame) -> DataFrame:
    """Filter to the one modelled series per crypto, so that the symbol alone is the series key."""
    return silver_df.filter(
        f"type = 'cryptos' AND base_currency = '{BAR_CURRENCY}' AND frequency = '{INTRADAY}'"
    )


@dataclass(frozen=True)
class Panel:
    """One row per coin and bar, with the coin's close and one feature column per predictor."""

    rows: DataFrame
    layout: Layout
    features: Sequence[str]

    @classmethod
    def build(
        cls,
        coin_bars: DataFrame,
        predictor_bars: DataFrame,
        predictors: Sequence[str],
        period: Period,
        labelled: bool = True,
    ) -> Panel:
        """Align the closes of `predictors`, which are symbols in `predictor_bars`, with each coin's bars.

        Predictor closes are forward-filled; only rows before a predictor's first match are back-filled. A labelled
        panel also has the next close as `label`, and a `draw` column for reproducible hold-out splits.
        """
        coin_bars = filter_bars(coin_bars, *period)
        layout = Layout.measure(coin_bars, COIN)
        predictor_closes = panels.pivot_closes(
            filter_bars(predictor_bars, *period), predictors
        )
        align = partial(
            panels.align,
            predictors=predictor_closes,
            fill=(FORWARD, BACKWARD),
            horizon=int(labelled),
        )
        aligned_df = layout.apply(coin_bars, close_series, align)
        features = [panels.close_column(name) for name in predictors]
        return cls(
            aligned_df.withColumn("draw", draw(COIN)) if labelled else aligned_df,
            layout,
            features,
        )

    def for_training(
        self, test_percent: int = 30, varied_features: bool = True
    ) -> Panel:
        """Keep the coins with enough training data and add `split` and `fold`. The rows are materialized for reuse.

        If `varied_features` is false, features only have to be non-null and may be constant.
        """
        df = materialize(self.rows.drop("close"), "panel")
        varying_cols = ["label", *(self.features if varied_features else ())]
        complete_df = drop_incomplete(df, self.features)
        trainable_coins = materialize(
            panels.trainable_series(complete_df, COIN, varying_cols), "trainable"
        )
        df = random_split(self.layout.attach(df, trainable_coins, "semi"), test_percent)
        return replace(
            self, rows=df.withColumn("fold", F.col("draw") % NUM_FOLDS).drop("draw")
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")
