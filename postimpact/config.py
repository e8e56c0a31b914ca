"""Default parameters of the jobs.  Every job takes these as keyword arguments."""

from __future__ import annotations

import datetime as _dt

# Posts before this instant are outside the study window.
START = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)
# The instrument whose hourly return is the impact of a post.
MAIN_SYMBOL = "IDXA"
# Largest gap between a post and the bar it is matched to.
TOLERANCE_HOURS = 96
# Width of the time buckets used to turn the as-of join into an equi-join.
BUCKET_SECONDS = 86_400
# |impact| thresholds in percent: topic ranking, high-impact posts, market shocks.
RANKING_THRESHOLD = 0.5
HIGH_IMPACT_THRESHOLD = 1.2
SHOCK_THRESHOLD = 1.5
# Bars of the index looked at on each side of a post's own bar.
EVENT_BARS = 7
# Days of market context added on each side of the posts' time range.
CONTEXT_PADDING_DAYS = 5
# Class labels and their display names, in label order.
CLASS_NAMES = {-1: "Drop", 0: "Noise", 1: "Rise"}
# Manual class weights used when comparing weighting schemes.
MANUAL_CLASS_WEIGHTS = {-1: 10.0, 0: 1.0, 1: 5.0}
# Calls closer than this between rise and drop probability are "too close".
TOO_CLOSE_MARGIN = 0.08
# Histogram bins of the impact distribution.
HISTOGRAM_BINS = 50
# Number of most frequent topic labels turned into flag features.
TOP_TOPICS = 5
# Separator between topics when a post's topics are joined into one label.
TOPIC_SEPARATOR = ","
# Default topic names behind the flags of the market report.
TOPIC_FLAG_NAMES = {
    "politics": "DOMESTIC_POLICY",
    "trade": "ECONOMY",
    "crypto": "CRYPTO",
    "geopolitics": "GEOPOLITICS",
    "economy": "ECONOMY",
}
# Characters of text considered by the lexicon sentiment score.
SENTIMENT_PREFIX_CHARS = 1000
# Similar earlier posts shown for each text to score, and hours after a bar's start at which its move is known.
PRECEDENTS = 5
OUTCOME_HOURS = 1
