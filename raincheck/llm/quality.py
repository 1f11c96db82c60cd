"""A document quality classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses only content features, the other only metadata. In each round both score all unlabelled
documents, and each one's most confident predictions become pseudo-labels for the other. Both are calibrated
on held-out labelled rows. The views are treated as independent evidence: their log odds are summed and the
double-counted prior is subtracted. This is done separately for the ``quality`` and ``toxic`` labels.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    make_valid_utf8,
    octet_length,
    pmod,
    replace,
    signum,
    spark_partition_id,
    split,
    struct,
    tanh,
    when,
    xxhash64,
)

from raincheck.llm.arrays import flatten
from raincheck.llm.quality_views import (
    FEATURE_DTYPE,
    Lexicon,
    Linear,
    content_view,
    family_of,
    fit_logistic,
    metadata_view,
    extract_terms,
)
from raincheck.llm.runtime import (
    Columns,
    ScratchSpace,
    map_batches,
    hint_shuffle_hash,
    stored,
    text_bytes,
)
from raincheck.operators.dedupe import first_per_key
from raincheck.operators.frames import explode_variants
from raincheck.operators.ordering import top_per_group

_REJECTED_CLASSES = {"quality": 0, "toxic": 1}
_LABELS = tuple(_REJECTED_CLASSES)
_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_PENALTIES = {"content": 0.02, "metadata": 10.0}
_CALIBRATION_FOLDS = 4
_RANKING_BUCKETS = 256
# G-test threshold: about one term in two thousand reaches it by chance.
_MIN_EVIDENCE = 12.0
# Terms with a dedicated feature. Low quality shows mostly in text statistics, toxicity only in the words used.
_DEDICATED_FEATURE_COUNTS = {"quality": 32, "toxic": 288}

Classifiers = Mapping[tuple[str, str], Linear]


class CoTrainingConfig(NamedTuple):
    """Co-training settings, which also bound the amount of data collected to the driver.

    The classifiers are fitted on at most ``max_labelled`` labelled documents, sampled by a hash of the id.
    In round n, each view pseudo-labels at most n times ``per_round`` documents per class, scaled by the class
    proportions, with a probability of at least ``confidence``. The metadata view uses the ``categories`` and
    ``sizes`` columns present in the input, plus the line count.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    per_round: int = 300
    confidence: float = 0.95
    categories: Sequence[str] = ("source", "lang")
    sizes: Sequence[str] = ("n_chars",)


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1) and score every row.

    Returns ``doc_id``; the probability of good quality per view (``content_score``, ``metadata_score``) and
    combined (``quality_score``); the probability of toxicity (``toxic_score``); and ``keep``, which is false
    if the probability of either low quality or toxicity exceeds 0.5.

    Labels that are null, neither 0 nor 1, or conflicting for the same id are treated as missing. With no
    labels, all probabilities are 0.5 and every row is kept. Null metadata is treated as its own category.
    Duplicate rows and rows with a null id are scored like any other.
    """
    valid_labels = _resolve_consensus_labels(labels)
    pages = _pages(docs, config)
    with ScratchSpace() as scratch:
        matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(
            config.max_labelled
        )
        is_calibration = pmod(xxhash64("doc_id", lit("fold")), _CALIBRATION_FOLDS) == 0
        sample = scratch.store(sampled_labels.withColumn("calibrates", is_calibration))
        train_labels = broadcast(sample.filter("NOT calibrates"))
        lexicon = _build_lexicon(
            pages.select("doc_id", "text").join(train_labels, "doc_id"), scratch
        )
        schema = "doc_id long, content binary, metadata binary"
        views = scratch.store(
            map_batches(pages, partial(_extract_feature_views, lexicon), schema)
        )
        feature_dims = {
            "content": len(content_view(b"", lexicon)),
            "metadata": len(metadata_view([], [0] * (len(config.sizes) + 1))),
        }
        labelled = _deduplicate_views(
            views.join(broadcast(sample), "doc_id"), sample.columns
        )
        trainer = _ClassifierTrainer(labelled.toArrow(), feature_dims)

        unlabelled = scratch.store(
            views.join(hint_shuffle_hash(valid_labels), "doc_id", "left_anti")
        )
        classifiers = trainer.fit()
        for round_number in range(1, config.rounds + 1):
            quotas = {
                label: round_number * config.per_round * trainer.class_shares(label)
                for label in _LABELS
            }
            classifiers = trainer.fit(
                _select_pseudo_labels(
                    unlabelled, classifiers, quotas, config.confidence
                )
            )

        logits = _predict_log_odds(views, classifiers)
        return stored(
            _combine_view_scores(
                logits, {label: trainer.prior_log_odds(label) for label in _LABELS}
            )
        )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Drop rows whose id is rejected by :func:`score_quality`, preserving all columns."""
    rejected = hint_shuffle_hash(
        score_quality(docs, labels, config).filter(~col("keep"))
    )
    return docs.join(rejected, docs["doc_id"] == rejected["doc_id"], "left_anti")


class _ClassifierTrainer:
    """Fits and calibrates a classifier for each label and view, on the labelled sample and pseudo-labels."""

    def __init__(self, labelled: pa.Table, feature_dims: Mapping[str, int]):
        self._widths = feature_dims
        order = np.argsort(labelled["doc_id"].to_numpy())
        self._features = {
            view: self._matrix(labelled, view)[order] for view in feature_dims
        }
        self._labels = {
            label: labelled[label].fill_null(-1).to_numpy()[order] for label in _LABELS
        }
        self._calibrates = labelled["calibrates"].to_numpy().astype(bool)[order]

    def class_shares(self, label: str) -> np.ndarray:
        counts = np.array(
            [(self._labels[label] == value).sum() + 1 for value in (0, 1)]
        )
        return counts / counts.sum()

    def prior_log_odds(self, label: str) -> float:
        negative, positive = self.class_shares(label)
        return math.log(positive / negative)

    def fit(self, pseudo_labels: pa.Table | None = None) -> Classifiers:
        return {
            (label, view): self._fit(label, view, pseudo_labels)
            for label, view in product(_LABELS, _OTHER_VIEW)
        }

    def _fit(self, label: str, view: str, pseudo_labels: pa.Table | None) -> Linear:
        features = self._features[view]
        targets = self._labels[label]
        is_train = (targets >= 0) & ~self._calibrates
        is_held_out = (targets >= 0) & self._calibrates
        x_train = features[is_train]
        y_train = targets[is_train]
        if pseudo_labels is not None:
            pseudo_labelled = pseudo_labels.filter(
                (pc.field("label") == label) & (pc.field("pupil") == view)
            )
            x_train = np.vstack([x_train, self._matrix(pseudo_labelled, view)])
            y_train = np.concatenate([y_train, pseudo_labelled["value"].to_numpy()])
        return fit_logistic(x_train, y_train, _PENALTIES[view]).calibrated(
            features[is_held_out], targets[is_held_out]
        )

    def _matrix(self, table: pa.Table, view: str) -> np.ndarray:
        return _features(table[view].combine_chunks()).reshape(
            len(table), self._widths[view]
        )


def _features(views: pa.Array) -> np.ndarray:
    return flatten(views)[0].view(FEATURE_DTYPE)


def _resolve_consensus_labels(labels: DataFrame) -> DataFrame:
    def resolve_label(label: str) -> Column:
        value = (
            col(label).try_cast("int")
            if label in labels.columns
            else lit(None).cast("int")
        )
        valid = when(value.isin(0, 1), value)
        return when(F.min(valid) == F.max(valid), F.min(valid)).alias(label)

    by_document = labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
    return by_document.agg(*map(resolve_label, _LABELS)).dropna(
        how="all", subset=list(_LABELS)
    )


def _pages(docs: DataFrame, config: CoTrainingConfig) -> DataFrame:
    def cast_columns(names: Sequence[str], data_type: str) -> list[Column]:
        return [
            (col(name) if name in docs.columns else lit(None)).try_cast(data_type)
            for name in names
        ]

    n_lines = octet_length("text") - octet_length(replace("text", lit("\n"))) + 1
    categories = array(
        *map(make_valid_utf8, cast_columns(config.categories, "string"))
    ).cast("array<string>")
    sizes = array(*cast_columns(config.sizes, "double"), n_lines.cast("double"))
    return docs.select(
        col("doc_id").cast("long"),
        text_bytes(),
        categories.alias("categories"),
        sizes.alias("sizes"),
    )


def _build_lexicon(labelled_texts: DataFrame, scratch: ScratchSpace) -> Lexicon:
    """Build a lexicon of the labelled sample's words and stems significantly associated with a rejected class.

    The top terms each get a dedicated feature; the rest share one with terms that have a similar G statistic.
    Near-duplicates count once, otherwise every word of a heavily duplicated text would appear significant.
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            terms = [" ".join(extract_terms(text)) for text in texts]
            yield list(map(family_of, texts)), batch["doc_id"], terms, *(
                batch[label] for label in _LABELS
            )

    examples = map_batches(
        labelled_texts,
        tokenise,
        "family long, doc_id long, terms string, quality int, toxic int",
    )
    examples = scratch.store(first_per_key(examples, ["family"], "doc_id"))
    counts = {
        (label, value): count_if(col(label) == value)
        for label, value in product(_LABELS, (0, 1))
    }
    totals = dict(zip(counts, examples.agg(*counts.values()).first()))

    def g_statistic(label: str) -> Column:
        """Compute the G statistic for the contingency table of document class by term presence."""
        values = 1 - _REJECTED_CLASSES[label], _REJECTED_CLASSES[label]
        sizes = [lit(totals[label, value]) for value in values]
        present = [counts[label, value] for value in values]
        absent = [total - count for total, count in zip(sizes, present)]
        statistic = 2 * (
            _log_likelihood(*present)
            + _log_likelihood(*absent)
            - _log_likelihood(*sizes)
        )
        return when(present[1] * sizes[0] > present[0] * sizes[1], statistic)

    doc_terms = examples.select(explode(split("terms", " ")).alias("term"), *_LABELS)
    stats = doc_terms.groupBy("term").agg(
        *(g_statistic(label).alias(label) for label in _LABELS)
    )
    scored = stats.select(
        "term",
        explode_variants({"label": label, "evidence": col(label)} for label in _LABELS),
    )
    significant = scored.filter(col("evidence") >= _MIN_EVIDENCE).toArrow()
    significant = significant.sort_by(
        [("evidence", "descending"), ("term", "ascending")]
    )
    dedicated_terms, pools = [], []
    for label, n_dedicated in _DEDICATED_FEATURE_COUNTS.items():
        ranked = (
            significant["term"]
            .filter(pc.equal(significant["label"], label))
            .to_pylist()
        )
        dedicated_terms += ranked[:n_dedicated]
        pools.append(ranked[n_dedicated:])
    return Lexicon(dedicated_terms, pools)


def _log_likelihood(negative: Column, positive: Column) -> Column:
    def xlogx(count: Column) -> Column:
        return count * log(greatest(count, lit(1)))

    return xlogx(negative) + xlogx(positive) - xlogx(negative + positive)


def _extract_feature_views(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        content = [content_view(text.as_py(), lexicon) for text in batch["text"]]
        metadata = list(
            map(
                metadata_view,
                batch["categories"].to_pylist(),
                batch["sizes"].to_pylist(),
            )
        )
        yield batch["doc_id"], list(map(bytes, content)), list(map(bytes, metadata))


def _deduplicate_views(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one pair of views per key, so that duplicate ids cannot inflate the data collected to the driver."""
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*_OTHER_VIEW)).alias("views"))
        .select(*keys, "views.*")
    )


def _predict_log_odds(views: DataFrame, classifiers: Classifiers) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            features = {
                view: _features(batch[view]).reshape(len(batch), -1)
                for view in _OTHER_VIEW
            }
            yield batch["doc_id"], *(
                np.round(model(features[view]), 6)
                for (_, view), model in classifiers.items()
            )

    columns = ", ".join(f"{label}_by_{view} double" for label, view in classifiers)
    return map_batches(views, score, f"doc_id long, {columns}")


def _select_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: Classifiers,
    quotas: Mapping[str, np.ndarray],
    confidence: float,
) -> pa.Table:
    """Select each view's most confident documents per class, unless the other view confidently disagrees."""
    margin = math.log(confidence / (1 - confidence))

    def build_candidate(label: str, view: str) -> dict[str, object]:
        logit = col(f"{label}_by_{view}")
        student_view = _OTHER_VIEW[view]
        negative_quota, positive_quota = (math.ceil(quota) for quota in quotas[label])
        return {
            "label": label,
            "pupil": student_view,
            "value": (logit > 0).cast("int"),
            "quota": when(logit > 0, positive_quota).otherwise(negative_quota),
            "certainty": F.abs(logit),
            "objection": -signum(logit) * col(f"{label}_by_{student_view}"),
        }

    candidates = _predict_log_odds(unlabelled, classifiers).select(
        "doc_id", explode_variants(build_candidate(*key) for key in classifiers)
    )
    confident = candidates.filter(
        (col("certainty") >= margin) & (col("objection") < margin)
    )
    group_keys = ["label", "pupil", "value"]
    max_quota = math.ceil(max(map(max, quotas.values())))
    # Every task emits its local top-k, so rank within buckets first to avoid one task reading from all of them.
    order = [desc("certainty"), xxhash64("doc_id")]
    bucket = spark_partition_id() % _RANKING_BUCKETS
    top_per_bucket = top_per_group(
        confident.withColumn("piece", bucket), [*group_keys, "piece"], order, max_quota
    )
    ranked = top_per_group(top_per_bucket, group_keys, order, max_quota)
    selected = ranked.filter(col("position") <= col("quota")).select(
        "doc_id", *group_keys
    )
    pseudo_labelled = _deduplicate_views(
        unlabelled.join(broadcast(selected), "doc_id"), selected.columns
    )
    return pseudo_labelled.toArrow().sort_by("doc_id")


def _combine_view_scores(logits: DataFrame, priors: Mapping[str, float]) -> DataFrame:
    def sigmoid(logit: Column) -> Column:
        return (1 + tanh(logit / 2)) / 2

    quality, toxic = (
        col(f"{label}_by_content") + col(f"{label}_by_metadata") - priors[label]
        for label in _LABELS
    )
    return logits.select(
        "doc_id",
        *(
            sigmoid(col(f"quality_by_{view}")).alias(f"{view}_score")
            for view in _OTHER_VIEW
        ),
        sigmoid(quality).alias("quality_score"),
        sigmoid(toxic).alias("toxic_score"),
        ((quality >= 0) & (toxic <= 0)).alias("keep"),
    )
