"""Report chart layouts: titles, panel order and line order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from daybrief.metrics.daily import AUDIENCE_COLUMNS, NEW_USER_COLUMNS
from daybrief.operators.series import chart_series

LAYOUT_COLUMNS = ("chart_title", "panel_no", "panel_title", "line_no")


class Panel(NamedTuple):
    title: str
    metrics: Sequence[str]


@dataclass(frozen=True)
class Chart:
    """A chart's title and its panels, keyed by name in display order."""

    title: str
    panels: Mapping[str, Panel]

    def retitled(self, title: str | None = None, **panel_titles: str) -> Self:
        """Return a copy with a new chart title and/or new titles for the named panels."""
        updated_panels = {
            name: self.panels[name]._replace(title=text)
            for name, text in panel_titles.items()
        }
        return replace(
            self,
            title=self.title if title is None else title,
            panels={**self.panels, **updated_panels},
        )

    def reordered(self, *panel_names: str) -> Self:
        """Return a copy with the named panels moved to the front, in the given order."""
        return replace(
            self,
            panels={name: self.panels[name] for name in (*panel_names, *self.panels)},
        )

    def series(self, daily_metrics: DataFrame) -> DataFrame:
        """Unpivot a report's daily metrics into ``(panel, metric, event_date, value)`` data points."""
        return chart_series(
            daily_metrics, {name: panel.metrics for name, panel in self.panels.items()}
        )

    def laid_out(self, daily_metrics: DataFrame) -> DataFrame:
        """Return the data points with chart and panel titles and 1-based panel and line numbers."""
        layout_cases = (
            when(
                col("metric") == metric,
                struct(*map(lit, (self.title, panel_no, panel.title, line_no))),
            )
            for panel_no, panel in enumerate(self.panels.values(), 1)
            for line_no, metric in enumerate(panel.metrics, 1)
        )
        points = self.series(daily_metrics)
        with_layout = points.withColumn("place", coalesce(*layout_cases)).select(
            *points.columns, "place.*"
        )
        return with_layout.toDF(*points.columns, *LAYOUT_COLUMNS)


FEED_CHART = Chart(
    "Key metrics for 7 days",
    {
        "views": Panel("Views", ["views"]),
        "likes": Panel("Likes", ["likes"]),
        "feed_dau": Panel("DAU", ["feed_dau"]),
        "ctr": Panel("CTR", ["ctr"]),
    },
)
APP_CHART = Chart(
    "App statistics for the week",
    {
        "dau": Panel("DAU", AUDIENCE_COLUMNS),
        "new_users": Panel("New users", NEW_USER_COLUMNS),
    },
)
