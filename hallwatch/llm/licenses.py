"""Licence detection by the Dice coefficient of word bigrams, as a single column expression with no shuffle.

A licence rarely spans a whole document, so matching is done on passages: each line and sentence, and every run of
consecutive ones, including paragraphs and the full text. For long templates, a run may start and end at any word.
Size bounds prune templates at two levels: per document, which usually leaves no candidates and avoids splitting the
text, and per passage.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hallwatch.llm.frames import let, text_or_empty
from hallwatch.llm.license_templates import standard_templates

_MATCH_TYPE = "STRUCT<dice: DOUBLE, template_bigrams: INT, license: STRING>"
_MATCHES_TYPE = f"ARRAY<{_MATCH_TYPE}>"
_RUNS_TYPE = f"ARRAY<STRUCT<last: INT, first: INT, match: {_MATCH_TYPE}, size: INT>>"
_STEPS_TYPE = "ARRAY<STRUCT<bigram: STRING, place: INT, opening: INT, closes: BOOLEAN>>"
_TEMPLATES_TYPE = (
    "ARRAY<STRUCT<license: STRING, is_long: BOOLEAN, bigrams: ARRAY<STRING>>>"
)
_LONG_TEMPLATE_WORDS = 32
# Prevents floating-point rounding from pruning a template that scores exactly at the threshold.
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, best-matching `license`, its `dice` coefficient and all detected `licenses`, sorted.

    `templates` are (name, text) pairs and default to common public licences. Text is normalised to lowercase words
    and numbers. Each passage is assigned to its most similar template if the Dice coefficient of their bigram sets
    is at least `threshold`. Ties go to the longer template, then to the name that sorts last. When runs overlap,
    the highest-scoring combination of runs determines which licences are reported.

    Text with no match, including null or empty text, gets a null `license` and `dice` and empty `licenses`. Text is
    never truncated and rows are processed independently, so null and duplicate IDs pass through, extra columns are
    ignored, and empty input produces no rows.
    """
    matches = match_licenses(docs.sparkSession, "text", templates, threshold)
    best_match = F.array_max("matches")
    return docs.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
    )


def match_licenses(
    spark: SparkSession,
    text: Column | str,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> Column:
    """Return an array of (`dice`, `template_bigrams`, `license`) for the best template of each matching passage."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    template_rows = _prepare_templates(
        spark, standard_templates() if templates is None else templates
    )
    if not template_rows:
        return F.array().cast(_MATCHES_TYPE)
    template_array = _typed_literal(
        [row.asDict() for row in template_rows], _TEMPLATES_TYPE
    )
    vocabulary = sorted({bigram for row in template_rows for bigram in row["bigrams"]})
    # To reach the threshold, the smaller set and the intersection must be at least this fraction of the larger set.
    min_ratio = threshold / (2 - threshold) - _EPSILON

    def find_candidates(doc_bigrams: Column) -> Column:
        """Prune templates by their overlap with the whole document, an upper bound on any passage's overlap."""

        def has_min_overlap(template: Column) -> Column:
            min_overlap = F.size(template["bigrams"]) * min_ratio
            return (F.size(doc_bigrams) >= min_overlap) & (
                _count_shared_bigrams(doc_bigrams, template) >= min_overlap
            )

        return F.filter(template_array, has_min_overlap)

    def find_best_match(bigrams: Column, candidates: Column) -> Column:
        def in_size_range(template: Column) -> Column:
            return F.size(template["bigrams"]).between(
                F.size(bigrams) * min_ratio, F.size(bigrams) / min_ratio
            )

        return F.array_max(
            F.transform(
                F.filter(candidates, in_size_range),
                lambda template: _score_template(bigrams, template),
            )
        )

    def match_passages(clean_text: Column, candidates: Column) -> Column:
        def match_passage(passage: Column) -> Column:
            return let(
                _distinct_bigrams(_words(passage)),
                lambda bigrams: find_best_match(bigrams, candidates),
            )

        run_matches = _select_best_matches(
            let(
                _steps(clean_text),
                lambda steps: _find_matching_runs(
                    steps, candidates, threshold, min_ratio
                ),
            )
        )
        return F.when(
            F.size(candidates) > 0,
            F.concat(
                F.transform(_split_passages(clean_text), match_passage), run_matches
            ),
        ).otherwise(F.array())

    def match_document(clean_text: Column) -> Column:
        doc_bigrams = _distinct_bigrams(
            _words(clean_text), lambda bigram: bigram.isin(vocabulary)
        )
        return let(
            let(doc_bigrams, find_candidates),
            lambda candidates: match_passages(clean_text, candidates),
        )

    return F.filter(
        let(_normalised(text_or_empty(text)), match_document),
        lambda match: match["dice"] >= threshold,
    )


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[Row]:
    """Compute each template's `bigrams` with the same expressions that are applied to documents."""
    template_array = _typed_literal(
        [list(template) for template in templates], "ARRAY<ARRAY<STRING>>"
    )
    df = spark.range(1, numPartitions=1).select(
        F.explode(template_array).alias("template")
    )
    words = _words(_normalised(F.col("template")[1]))
    is_long = (F.size(words) >= _LONG_TEMPLATE_WORDS).alias("is_long")
    df = df.select(
        F.col("template")[0].alias("license"),
        is_long,
        _distinct_bigrams(words).alias("bigrams"),
    )
    return [row for row in df.collect() if row["bigrams"]]


def _normalised(text: Column) -> Column:
    """Normalise text to lowercase letters and digits, separated only by spaces, newlines and sentence-ending dots."""
    clean_text = F.regexp_replace(F.lower(text), r"[^a-z \n.\p{L}\p{N}]|\.(?=\S)", " ")
    return F.replace(clean_text, F.lit("licenc"), F.lit("licens"))


def _words(clean_text: Column) -> Column:
    space_delimited = F.replace(
        F.replace(clean_text, F.lit("\n"), F.lit(" ")), F.lit("."), F.lit(" ")
    )
    return F.array_remove(F.split(space_delimited, " "), "")


def _distinct_bigrams(
    words: Column, predicate: Callable[[Column], Column] = F.isnotnull
) -> Column:
    """Return the distinct word bigrams that satisfy `predicate`, which also receives a null for the last word."""

    def to_bigrams(tokens: Column) -> Column:
        return F.transform(
            tokens, lambda word, i: F.concat(word, F.lit(" "), F.get(tokens, i + 1))
        )

    return F.array_distinct(F.filter(let(words, to_bigrams), predicate))


def _count_shared_bigrams(bigrams: Column, template: Column) -> Column:
    return F.size(F.array_intersect(bigrams, template["bigrams"]))


def _score_template(bigrams: Column, template: Column) -> Column:
    template_size = F.size(template["bigrams"])
    dice = (
        2 * _count_shared_bigrams(bigrams, template) / (F.size(bigrams) + template_size)
    )
    return F.struct(
        dice.alias("dice"),
        template_size.alias("template_bigrams"),
        template["license"].alias("license"),
    )


def _split_passages(clean_text: Column) -> Column:
    """Split text into lines and sentences. Each is matched independently, even inside another licence."""
    return F.concat(F.split(clean_text, "\n"), F.split(clean_text, r"\."))


def _steps(clean_text: Column) -> Column:
    """List each `bigram` with its index (`place`) and its line or sentence's start (`opening`) and end flag (`closes`)."""

    def with_offsets(words: Column) -> Column:
        return F.transform(
            words,
            lambda word, offset: F.struct(word.alias("word"), offset.alias("before")),
        )

    def to_steps(words: Column) -> Column:
        def make_step(word: Column, i: Column) -> Column:
            return F.struct(
                F.concat(word["word"], F.lit(" "), F.get(words, i + 1)["word"]).alias(
                    "bigram"
                ),
                i.alias("place"),
                (i - word["before"]).alias("opening"),
                (F.coalesce(F.get(words, i + 2)["before"], F.lit(0)) == 0).alias(
                    "closes"
                ),
            )

        return F.filter(
            F.transform(words, make_step), lambda step: step["bigram"].isNotNull()
        )

    return let(
        F.flatten(
            F.transform(
                F.split(clean_text, r"[\n.]"), lambda part: with_offsets(_words(part))
            )
        ),
        to_steps,
    )


def _find_matching_runs(
    steps: Column, candidates: Column, threshold: float, min_ratio: float
) -> Column:
    """Find the runs that reach `threshold` against a candidate, with their `first` and `last` bigram positions.

    A single pass maintains `recent`, a sliding window of distinct bigrams, newest first and one longer than the size
    bounds allow. Every run ending at the current step is a prefix of this window, even in repetitive text. Adding an
    adjacent bigram that is in the template never lowers the coefficient, so runs for a long template only need to
    start and end where no such bigram is adjacent.
    """
    max_run_size = (
        F.array_max(
            F.transform(candidates, lambda template: F.size(template["bigrams"]))
        )
        / min_ratio
    )

    def is_boundary(template: Column, inner: Column, outer: Column) -> Column:
        has_inner, has_outer = (
            F.array_contains(template["bigrams"], step["bigram"])
            for step in (inner, outer)
        )
        return has_inner & ~has_outer.eqNullSafe(True)

    def find_runs_ending_at(step: Column, window: Column) -> Column:
        def can_end(template: Column) -> Column:
            at_boundary = is_boundary(template, step, F.get(steps, step["place"] + 1))
            has_min_overlap = (
                _count_shared_bigrams(window["bigram"], template)
                >= F.size(template["bigrams"]) * min_ratio
            )
            return (
                F.when(template["is_long"], at_boundary).otherwise(step["closes"])
                & has_min_overlap
            )

        def match_template(template: Column) -> Column:
            def score_run(start: Column, i: Column) -> Column:
                previous = F.get(window, i + 1)
                is_long = template["is_long"]
                starts_segment = F.coalesce(
                    previous["place"] < start["opening"], F.lit(True)
                )
                first = (
                    F.when(is_long, start["place"])
                    .otherwise(start["opening"])
                    .alias("first")
                )
                match = _score_template(
                    F.slice(window, 1, i + 1)["bigram"], template
                ).alias("match")
                run = F.struct(
                    step["place"].alias("last"), first, match, (i + 1).alias("size")
                )
                return F.when(
                    F.when(is_long, is_boundary(template, start, previous)).otherwise(
                        starts_segment
                    ),
                    run,
                )

            return F.filter(
                F.transform(window, score_run),
                lambda run: run["match"]["dice"] >= threshold,
            )

        return F.flatten(F.transform(F.filter(candidates, can_end), match_template))

    def scan(window_size: Column) -> Column:
        def advance_window(acc: Column, step: Column) -> Column:
            def make_state(window: Column) -> Column:
                runs = acc["runs"]
                updated_runs = let(
                    find_runs_ending_at(step, window),
                    lambda new: F.when(F.size(new) > 0, F.concat(runs, new)),
                )
                return F.struct(
                    window.alias("recent"), F.coalesce(updated_runs, runs).alias("runs")
                )

            other_steps = F.filter(
                acc["recent"], lambda previous: previous["bigram"] != step["bigram"]
            )
            return let(
                F.slice(F.concat(F.array(step), other_steps), 1, window_size),
                make_state,
            )

        initial_state = F.struct(
            F.array().cast(_STEPS_TYPE).alias("recent"),
            F.array().cast(_RUNS_TYPE).alias("runs"),
        )
        return F.aggregate(steps, initial_state, advance_window)["runs"]

    return let(F.least(max_run_size, F.size(steps)).cast("int") + 1, scan)


def _select_best_matches(runs: Column) -> Column:
    """Return the matches whose licence is in the highest-scoring chain of runs, found by dynamic programming.

    A run scores its Dice coefficient for each bigram it shares with its template that the chain does not yet cover.
    This prevents a fragment of a licence, or the halves of two adjacent ones, from matching a related licence.
    """

    def make_chain(score: Column, last: Column, licenses: Column) -> Column:
        return F.struct(
            score.alias("worth"), last.alias("last"), licenses.alias("licenses")
        )

    def update_chains(chains: Column, run: Column) -> Column:
        match = run["match"]
        shared_count = F.rint(
            match["dice"] * (run["size"] + match["template_bigrams"]) / 2
        )

        def extend_chain(chain: Column) -> Column:
            covered_count = F.greatest(chain["last"] - run["first"] + 1, F.lit(0))
            score = chain["worth"] + match["dice"] * (shared_count - covered_count)
            return F.when(
                2 * covered_count < shared_count,
                make_chain(score, run["last"], chain["licenses"]),
            )

        def append_if_best(chain: Column) -> Column:
            updated_chain = chain.withField(
                "licenses", F.array_union(chain["licenses"], F.array(match["license"]))
            )
            is_best = chain["worth"] > F.element_at(chains, -1)["worth"]
            return F.when(is_best, F.concat(chains, F.array(updated_chain))).otherwise(
                chains
            )

        return let(F.array_max(F.transform(chains, extend_chain)), append_if_best)

    def deduplicate_runs(sorted_runs: Column) -> Column:
        def is_best(run: Column, i: Column) -> Column:
            next_run = F.get(sorted_runs, i + 1)
            return (
                next_run.isNull()
                | (next_run["last"] != run["last"])
                | (next_run["first"] != run["first"])
            )

        return F.filter(sorted_runs, is_best)

    def filter_by_best_chain(sorted_runs: Column) -> Column:
        empty_chain = make_chain(F.lit(0.0), F.lit(-1), F.array().cast("ARRAY<STRING>"))
        best_licenses = F.element_at(
            F.aggregate(sorted_runs, F.array(empty_chain), update_chains), -1
        )["licenses"]
        matches = sorted_runs["match"]
        return let(
            best_licenses,
            lambda names: F.filter(
                matches, lambda match: F.array_contains(names, match["license"])
            ),
        )

    return let(let(F.sort_array(runs), deduplicate_runs), filter_by_best_chain)
