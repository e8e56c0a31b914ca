"""Per-post text and calendar features, top-topic flags and lexicon sentiment.

All features are row-local column expressions evaluated in generated code; the only
fitted piece is the list of most frequent topic labels (``TopTopicFlags``), which is a
savable ``pyspark.ml`` stage so training and scoring use the same list.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postimpact import config
from postimpact.functions import text as tx
from postimpact.functions.lexicon import labelled_terms, terms
from postimpact.functions.sizing import broadcast_if_small
from postimpact.functions.time import utc_hour, utc_weekday
from postimpact.operators.dataset import COMPLETE_CTE

FEATURE_COLUMNS = ["text_length", "word_count", "avg_word_length", "economy_keyword_count",
                   "politics_keyword_count", "uppercase_ratio", "has_all_caps_word",
                   "exclamation_count", "question_count", "hour", "day_of_week", "is_weekend"]


def length_columns(text="clean_text") -> dict[str, Column]:
    n = F.length(tx.col_of(text)).cast("int")
    wc = tx.word_count(text)
    return {"text_length": n, "word_count": wc, "avg_word_length": n.cast("double") / (wc + 1)}


def keyword_columns(lexicon: DataFrame, text="clean_text") -> dict[str, Column]:
    lowered = F.lower(tx.col_of(text))
    return {"economy_keyword_count": tx.distinct_hits(lowered, terms(lexicon, "feature_economy")),
            "politics_keyword_count": tx.distinct_hits(lowered, terms(lexicon, "feature_politics"))}


def capitalization_columns(text="clean_text") -> dict[str, Column]:
    c = tx.col_of(text)
    caps = tx.count_matches(c, r"\p{IsUppercase}")
    all_caps = F.exists(tx.tokens(c), lambda w: (F.length(w) > 2) & (F.upper(w) == w) & (F.lower(w) != w))
    return {"uppercase_ratio": caps.cast("double") / (F.length(c) + 1),
            "has_all_caps_word": F.coalesce(all_caps, F.lit(False)).cast("int")}


def punctuation_columns(text="clean_text") -> dict[str, Column]:
    return {"exclamation_count": tx.count_matches(text, "!"), "question_count": tx.count_matches(text, r"\?")}


def calendar_columns(ts="ts") -> dict[str, Column]:
    dow = utc_weekday(ts)
    return {"hour": utc_hour(ts), "day_of_week": dow, "is_weekend": (dow >= 5).cast("int")}


def _select(df: DataFrame, cols: dict[str, Column], key: str = "post_id") -> DataFrame:
    return df.select(key, *[c.alias(n) for n, c in cols.items()])


def length_features(labelled: DataFrame) -> DataFrame:
    return _select(labelled, length_columns())


def keyword_features(labelled: DataFrame, lexicon: DataFrame) -> DataFrame:
    return _select(labelled, keyword_columns(lexicon))


def capitalization_features(labelled: DataFrame) -> DataFrame:
    return _select(labelled, capitalization_columns())


def punctuation_features(labelled: DataFrame) -> DataFrame:
    return _select(labelled, punctuation_columns())


def calendar_features(labelled: DataFrame) -> DataFrame:
    return _select(labelled, calendar_columns())


def engineered_columns(lexicon: DataFrame, text="clean_text", ts="ts") -> dict[str, Column]:
    """The twelve engineered features, in their fixed order."""
    cols = {**length_columns(text), **keyword_columns(lexicon, text), **capitalization_columns(text),
            **punctuation_columns(text), **calendar_columns(ts)}
    return {n: cols[n] for n in FEATURE_COLUMNS}


def joined_label(topics="topics", separator: str = config.TOPIC_SEPARATOR) -> Column:
    return F.coalesce(F.array_join(tx.col_of(topics), separator), F.lit(""))


def top_topic_labels(labelled: DataFrame, k: int = config.TOP_TOPICS,
                     separator: str = config.TOPIC_SEPARATOR) -> DataFrame:
    """rank, label, posts: the k labels with most posts; ties to the earliest post (ts, post_id).

    A post's label is its topics joined with ``separator``, so a combination is one label.
    """
    counts = (labelled.groupBy(joined_label("topics", separator).alias("label"))
              .agg(F.count(F.lit(1)).alias("posts"), F.min(F.struct("ts", "post_id")).alias("first")))
    top = counts.orderBy(F.desc("posts"), F.asc("first")).limit(k)
    w = Window.orderBy(F.desc("posts"), F.asc("first"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "label", "posts")


class _TopTopicParams(HasInputCol, HasOutputCol):
    k = Param(Params._dummy(), "k", "number of labels", TypeConverters.toInt)
    separator = Param(Params._dummy(), "separator", "topic separator", TypeConverters.toString)
    asVector = Param(Params._dummy(), "asVector", "emit a vector instead of array<int>",
                     TypeConverters.toBoolean)
    expand = Param(Params._dummy(), "expand", "emit one has_<label> int column per label",
                   TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(inputCol="topics", outputCol="top_topic_flags", k=config.TOP_TOPICS,
                         separator=config.TOPIC_SEPARATOR, asVector=False, expand=False)


class TopTopicFlags(Estimator, _TopTopicParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the most frequent topic labels; the model flags each post with has_<label>."""

    @keyword_only
    def __init__(self, *, inputCol="topics", outputCol="top_topic_flags", k=config.TOP_TOPICS,
                 separator=config.TOPIC_SEPARATOR, asVector=False, expand=False):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "TopTopicFlagsModel":
        ranked = top_topic_labels(dataset.withColumnRenamed(self.getInputCol(), "topics")
                                  if self.getInputCol() != "topics" else dataset,
                                  self.getOrDefault(self.k), self.getOrDefault(self.separator))
        labels = [r["label"] for r in ranked.orderBy("rank").collect()]
        model = TopTopicFlagsModel(labels=labels)
        return self._copyValues(model)


class TopTopicFlagsModel(Model, _TopTopicParams, DefaultParamsReadable, DefaultParamsWritable):
    labels = Param(Params._dummy(), "labels", "fitted labels in rank order", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, labels=None):
        super().__init__()
        self._setDefault(labels=[])
        if labels is not None:
            self._set(labels=labels)

    def flag_names(self) -> list[str]:
        return [f"has_{label}" for label in self.getOrDefault(self.labels)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined = joined_label(self.getInputCol(), self.getOrDefault(self.separator))
        flags = [F.coalesce(joined.contains(label).cast("int"), F.lit(0))
                 for label in self.getOrDefault(self.labels)]
        if self.getOrDefault(self.expand):
            return dataset.withColumns(dict(zip(self.flag_names(), flags)))
        arr = F.array(*flags).cast("array<int>")
        if self.getOrDefault(self.asVector):
            arr = array_to_vector(arr.cast("array<double>"))
        return dataset.withColumn(self.getOutputCol(), arr)


def sentiment_scores(labelled: DataFrame, polarity: DataFrame,
                     prefix_chars: int = config.SENTIMENT_PREFIX_CHARS) -> DataFrame:
    """post_id, sentiment: mean lexicon polarity of the tokens of the first characters.

    The text's first ``prefix_chars`` characters are lower-cased and split on white
    space; ``. , ! ?`` are stripped from token ends.  Repeats count each time; 0.0 when
    no token is in the lexicon.  Tokens are exploded (a post without tokens keeps one
    empty row), left-joined to the lexicon, broadcast when its size is proven small,
    and averaged per post; the average is pre-aggregated map-side, so one partial row
    per post and task reaches the shuffle.  (A lexicon compiled into a map literal
    would be searched linearly for every token.)
    """
    toks = F.transform(tx.tokens(F.lower(F.substring(F.coalesce(F.col("clean_text"), F.lit("")), 1, prefix_chars))),
                       lambda t: F.regexp_replace(t, r"^[.,!?]+|[.,!?]+$", ""))
    words = labelled.select("post_id", F.explode_outer(toks).alias("word"))
    lexicon = broadcast_if_small(polarity.select("word", "polarity"))
    return (words.join(lexicon, "word", "left")
            .groupBy("post_id").agg(F.avg("polarity").alias("s"))
            .select("post_id", F.coalesce("s", F.lit(0.0)).alias("sentiment")))


def build_feature_table(labelled: DataFrame, lexicon: DataFrame, flags_model: TopTopicFlagsModel,
                        polarity: DataFrame | None = None) -> DataFrame:
    """post_id, target, the twelve features and top_topic_flags (array<int>, rank order).

    With ``polarity`` given, a sentiment column is added as well.
    """
    cols = engineered_columns(lexicon)
    base = flags_model.transform(labelled)
    out = base.select("post_id", "target", *[c.alias(n) for n, c in cols.items()], "top_topic_flags")
    if polarity is not None:
        out = out.join(sentiment_scores(labelled, polarity), "post_id", "left")
    return out


def select_feature_columns(features: DataFrame, flag_names: list[str],
                           exclude: tuple[str, ...] = ("post_id", "target", "is_noise", "impact")) -> DataFrame:
    """position, feature: numeric columns of the feature table that reach a model, in
    table order, each top-topic flag counted as its own has_<label> column."""
    names: list[str] = []
    for f in features.schema.fields:
        if f.name in exclude:
            continue
        if f.name == "top_topic_flags":
            names += flag_names
        elif isinstance(f.dataType, T.NumericType):
            names.append(f.name)
    spark = features.sparkSession
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature string")


# Scoring-time features of raw request texts.

def letters_only_columns(text="text") -> dict[str, Column]:
    raw = F.coalesce(tx.col_of(text), F.lit(""))
    letters = tx.letters_only(raw)
    n = F.length(letters).cast("int")
    wc = tx.word_count(letters)
    caps = tx.count_matches(raw, r"\p{IsUppercase}")
    all_caps = F.exists(tx.tokens(raw), lambda w: (F.length(w) > 2) & (F.upper(w) == w) & (F.lower(w) != w))
    return {
        "letters": letters,
        "text_length": n,
        "word_count": wc,
        "avg_word_length": F.when(wc > 0, n.cast("double") / (wc + 1)).otherwise(F.lit(0.0)),
        "uppercase_ratio": F.when(F.length(raw) > 0, caps.cast("double") / F.length(raw)).otherwise(F.lit(0.0)),
        "exclamation_count": tx.count_matches(raw, "!"),
        "question_count": tx.count_matches(raw, r"\?"),
        "has_all_caps_word": F.coalesce(all_caps, F.lit(False)).cast("int"),
    }


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (repeated deliveries are identical rows)."""
    return requests.select("request_id", "requested_at", "model_name", "text").distinct()


def letters_only_features(requests: DataFrame) -> DataFrame:
    return _select(distinct_requests(requests), letters_only_columns(), key="request_id")


def token_count(tokens_col: Column, words: list[str]) -> Column:
    """Occurrences of whole tokens equal to one of ``words``."""
    if not words:
        return F.lit(0)
    lit = F.array(*[F.lit(w) for w in words])
    return F.size(F.filter(tokens_col, lambda t: F.array_contains(lit, t))).cast("int")


def token_keyword_counts(requests: DataFrame, lexicon: DataFrame) -> DataFrame:
    """request_id, economy_token_count, politics_token_count on the letters-only text."""
    toks = tx.tokens(tx.letters_only(F.coalesce(F.col("text"), F.lit(""))))
    return distinct_requests(requests).select(
        "request_id",
        token_count(toks, terms(lexicon, "token_economy")).alias("economy_token_count"),
        token_count(toks, terms(lexicon, "token_politics")).alias("politics_token_count"))


def topic_mention_flags(requests: DataFrame, lexicon: DataFrame) -> DataFrame:
    """request_id, label, flag: 1 when the topic's plain name occurs in the raw text."""
    mentions = labelled_terms(lexicon, "mention")
    lowered = F.lower(F.coalesce(F.col("text"), F.lit("")))
    entries = F.array(*[F.struct(F.lit(label).alias("label"),
                                 tx.contains_any(lowered, kws).cast("int").alias("flag"))
                        for label, kws in mentions])
    return (distinct_requests(requests).select("request_id", F.explode(entries).alias("m"))
            .select("request_id", "m.label", "m.flag"))


# Reference SQL (DuckDB) for the per-post features of the labelled rows.
_TOKENS_SQL = rf"list_filter(regexp_split_to_array(clean_text, '{tx.WS}+'), lambda w: w <> '')"

LENGTH_FEATURES_SQL = f"""WITH {COMPLETE_CTE},
sizes AS (SELECT post_id, CAST(length(clean_text) AS INTEGER) AS n, CAST(len({_TOKENS_SQL}) AS INTEGER) AS wc
          FROM labelled)
SELECT post_id, n AS text_length, wc AS word_count, n / (wc + 1.0) AS avg_word_length FROM sizes"""

PUNCTUATION_FEATURES_SQL = f"""WITH {COMPLETE_CTE}
SELECT post_id,
  CAST(length(clean_text) - length(replace(clean_text, '!', '')) AS INTEGER) AS exclamation_count,
  CAST(length(clean_text) - length(replace(clean_text, '?', '')) AS INTEGER) AS question_count
FROM labelled"""

CALENDAR_FEATURES_SQL = f"""WITH {COMPLETE_CTE}
SELECT post_id, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
  CAST(isodow(ts) >= 6 AS INTEGER) AS is_weekend
FROM labelled"""

KEYWORD_FEATURES_SQL = f"""WITH {COMPLETE_CTE},
terms AS (SELECT DISTINCT lexicon, lower(term) AS term FROM lexicon
          WHERE lexicon IN ('feature_economy', 'feature_politics') AND term IS NOT NULL)
SELECT l.post_id,
  CAST(count(DISTINCT t.term) FILTER (WHERE t.lexicon = 'feature_economy') AS INTEGER) AS economy_keyword_count,
  CAST(count(DISTINCT t.term) FILTER (WHERE t.lexicon = 'feature_politics') AS INTEGER) AS politics_keyword_count
FROM labelled l LEFT JOIN terms t ON contains(lower(l.clean_text), t.term)
GROUP BY l.post_id"""

CAPITALIZATION_FEATURES_SQL = f"""WITH {COMPLETE_CTE}
SELECT post_id,
  (length(clean_text) - length(regexp_replace(clean_text, '[A-Z]', '', 'g'))) / (length(clean_text) + 1.0)
    AS uppercase_ratio,
  CAST(coalesce(len(list_filter({_TOKENS_SQL}, lambda w: length(w) > 2 AND regexp_matches(w, '[A-Za-z]')
    AND NOT regexp_matches(w, '[a-z]'))) > 0, false) AS INTEGER) AS has_all_caps_word
FROM labelled"""

# Scoring-time features: requests (one per request_id; null text is empty).
_REQUEST_LETTERS_CTE = rf"""requests AS (SELECT DISTINCT request_id, coalesce(text, '') AS text FROM score_requests),
letters AS (
  SELECT request_id, regexp_replace(lower(text), '[^a-z{tx.WS_CHARS}]', '', 'g') AS letters FROM requests
)"""

TOKEN_KEYWORD_COUNTS_SQL = rf"""WITH {_REQUEST_LETTERS_CTE},
request_tokens AS (
  SELECT request_id, unnest(list_filter(regexp_split_to_array(letters, '{tx.WS}+'), lambda w: w <> '')) AS token
  FROM letters
),
token_terms AS (SELECT DISTINCT lexicon, lower(term) AS term FROM lexicon
                WHERE lexicon IN ('token_economy', 'token_politics') AND term IS NOT NULL)
SELECT l.request_id,
  CAST(count(k.term) FILTER (WHERE k.lexicon = 'token_economy') AS INTEGER) AS economy_token_count,
  CAST(count(k.term) FILTER (WHERE k.lexicon = 'token_politics') AS INTEGER) AS politics_token_count
FROM letters l LEFT JOIN request_tokens t USING (request_id) LEFT JOIN token_terms k ON t.token = k.term
GROUP BY l.request_id"""

TOPIC_MENTION_FLAGS_SQL = f"""WITH {_REQUEST_LETTERS_CTE},
mentions AS (SELECT label, lower(term) AS term FROM lexicon WHERE lexicon = 'mention')
SELECT r.request_id, m.label, CAST(bool_or(contains(lower(r.text), m.term)) AS INTEGER) AS flag
FROM requests r CROSS JOIN mentions m
GROUP BY r.request_id, m.label"""

TOP_TOPIC_FEATURES_SQL = f"""WITH {COMPLETE_CTE},
post_labels AS (SELECT coalesce(array_to_string(topics, ','), '') AS label, ts, post_id FROM labelled),
earliest AS (
  SELECT label, ts AS first_ts, post_id AS first_id FROM (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY ts, post_id) AS k FROM post_labels) WHERE k = 1
),
label_counts AS (
  SELECT c.label, c.posts, e.first_ts, e.first_id
  FROM (SELECT label, count(*) AS posts FROM post_labels GROUP BY label) c JOIN earliest e USING (label)
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY posts DESC, first_ts, first_id) AS INTEGER) AS rank, label, posts
  FROM label_counts
)
SELECT * FROM ranked WHERE rank <= 5"""

SENTIMENT_POLARITY_SQL = rf"""WITH {COMPLETE_CTE},
raw_tokens AS (
  SELECT post_id, unnest(list_filter(regexp_split_to_array(lower(substring(coalesce(clean_text, ''), 1, 1000)),
                                                           '{tx.WS}+'), lambda w: w <> '')) AS raw
  FROM labelled
),
post_tokens AS (SELECT post_id, regexp_replace(raw, '^[.,!?]+|[.,!?]+$', '', 'g') AS word FROM raw_tokens)
SELECT l.post_id, coalesce(avg(p.polarity), 0.0) AS sentiment
FROM labelled l LEFT JOIN post_tokens t USING (post_id) LEFT JOIN polarity_lexicon p ON p.word = t.word
GROUP BY l.post_id"""
