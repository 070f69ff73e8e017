"""Line deduplication by log template mining, based on Drain (He, Zhu, Zheng and Lyu, ICWS 2017).

Each line is routed to a leaf of a fixed-depth parse tree by its token count and leading tokens.
Within a leaf, positions where similar lines differ become ``<*>``, as do all tokens that look like
numbers, email addresses or URLs. Drain processes lines sequentially, so its templates depend on
input order. This implementation derives them from token frequencies, so every step is an
aggregation or a lookup join, no leaf is collected into a single task, and no Python runs on the
executors.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from clickrank.llm.frames import (
    digest_of,
    unused_column_name,
    bind_once,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from clickrank.operators.hot_keys import lookup_join
from clickrank.storage import materialize, materialized

WILDCARD = "<*>"

_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


class TemplateTreeConfig(NamedTuple):
    """Settings for template mining.

    A template must occur in at least ``min_texts`` distinct texts to be dropped. After masking
    numbers and addresses, a line must match most of its template's lines on a ``similarity``
    fraction of its tokens, and on at least ``min_fixed``. Its other tokens may be variable fields.
    """

    min_texts: int = 10
    leading_tokens: int = 2
    min_fixed: int = 3
    similarity: float = 0.5


def find_template_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return ``digest, line_nos, template, n_texts`` for each recurring template in each text.

    ``is_first`` flags the text with the lowest id, nulls last. Exact duplicates of a text count
    once, so that duplication alone does not mark their lines as boilerplate. Blank lines and lines
    containing only numbers and addresses have no template.
    """
    with materialized(_assign_line_leaves(docs, config)) as leaves:
        return _find_template_lines(docs, leaves, config)


def drop_template_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    count_as: str = "n_dropped_lines",
    keep_first: bool = False,
) -> DataFrame:
    """Remove the lines found by :func:`find_template_lines` and add their count as ``count_as``.

    All rows are kept, and the remaining lines keep their order. A ``text`` may become empty; nulls
    stay null. Identical texts get identical results. With ``keep_first``, each template is kept in
    the first text containing it, so that a widely copied article is not lost from the corpus.
    """
    digest_col = unused_column_name(docs, "digest")
    dropped_col = unused_column_name(docs, "dropped")
    line_nos = flatten(collect_list("line_nos")).alias(dropped_col)
    with materialized(_assign_line_leaves(docs, config)) as leaves:
        lines_to_drop = _find_template_lines(docs, leaves, config).filter(
            ~(col("is_first") & lit(keep_first))
        )
        drops_by_digest = lines_to_drop.groupBy(col("digest").alias(digest_col)).agg(
            line_nos
        )
        keyed_docs = docs.withColumn(digest_col, digest_of(text_or_empty()))
        joined = lookup_join(
            keyed_docs,
            drops_by_digest,
            digest_col,
            how="left",
            skewed_like=_select_row_digests(leaves).toDF(digest_col),
        )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), dropped_col
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    cleaned_text = when(isnull(dropped_col), col("text")).otherwise(
        bind_once(_split_lines(text_or_empty()), join_remaining_lines)
    )
    n_dropped = zeroifnull(array_size(dropped_col)).cast("bigint")
    return joined.withColumns({"text": cleaned_text, count_as: n_dropped}).drop(
        digest_col, dropped_col
    )


def _find_template_lines(
    docs: DataFrame, leaves: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    with materialized(_find_candidate_lines(docs, leaves, config)) as lines:
        clustered = materialize(
            lines.join(_cluster_lines(lines, config), ["digest", "first_no"])
        )

    def to_template_token(token: Column, position: Column) -> Column:
        return when(array_contains("fields", position), WILDCARD).otherwise(
            _mask_token(token)
        )

    template = array_join(
        transform(split_words(col("first.line")), to_template_token), " "
    )
    templates = (
        clustered.withColumn("field", explode_outer("fields"))
        .groupBy("cluster")
        .agg(
            count_distinct("digest").alias("n_texts"),
            collect_set("field").alias("fields"),
            F.min(struct(isnull("doc_id"), "doc_id", "digest", "line")).alias("first"),
        )
        .filter(col("n_texts") >= config.min_texts)
        .select("cluster", template, "n_texts", "first.digest")
        .toDF("cluster", "template", "n_texts", "first")
    )
    return lookup_join(clustered.drop("line"), templates, "cluster").select(
        "digest",
        "line_nos",
        "template",
        "n_texts",
        expr("digest = first").alias("is_first"),
    )


def _assign_line_leaves(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Assign each line to a parse tree leaf, returning ``digest, line_no, leaf``.

    Blank lines have a null leaf and are included only when they are the first line of a text.
    """
    exploded_lines = posexplode(_split_lines(col("text"))).alias("line_no", "line")
    lines = _texts(docs).select("digest", exploded_lines)
    tokens = col("tokens")
    has_tokens = size(tokens) > 0
    tokenized = _with_tokens(lines).filter(has_tokens | (col("line_no") == 0))
    return tokenized.select(
        "digest", "line_no", when(has_tokens, _leaf_key(tokens, config)).alias("leaf")
    )


def _select_row_digests(leaves: DataFrame) -> DataFrame:
    """Return one digest per input row, to detect skew from duplicates without rereading texts."""
    return leaves.filter("line_no = 0").select("digest")


def _find_candidate_lines(
    docs: DataFrame, leaves: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return the distinct lines of each distinct text that could match a recurring template.

    A template never spans leaves, so leaves with fewer than ``min_texts`` lines are skipped.
    """
    non_blank_lines = leaves.filter(isnotnull("leaf"))
    frequent_leaves = (
        non_blank_lines.groupBy("leaf").count().filter(col("count") >= config.min_texts)
    )
    candidates = lookup_join(
        non_blank_lines, frequent_leaves.select("leaf"), "leaf", how="semi"
    )
    line_nos_by_digest = candidates.groupBy("digest").agg(
        collect_set("line_no").alias("wanted")
    )
    candidate_texts = lookup_join(
        _texts(docs),
        line_nos_by_digest,
        "digest",
        skewed_like=_select_row_digests(leaves),
    )

    def select_candidates(all_lines: Column) -> Column:
        return transform("wanted", lambda line_no: struct(line_no, all_lines[line_no]))

    exploded_lines = inline(
        bind_once(_split_lines(col("text")), select_candidates)
    ).alias("no", "line")
    return (
        candidate_texts.select("digest", "doc_id", exploded_lines)
        .groupBy("digest", "line")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("no").alias("first_no"),
            collect_set("no").alias("line_nos"),
        )
    )


def _cluster_lines(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the ``cluster`` and variable positions (``fields``) of lines with enough fixed tokens.

    A token's support is the number of lines in the leaf that have it at the same position. A line's
    cluster size is estimated as the minimum support among the tokens a template requires, and a
    token is fixed if its support exceeds half that size. A template must contain an unmasked word,
    since numbers alone would merge unrelated lines. Lines share a cluster if they are identical
    after replacing each variable field with the most frequent token at its position.
    """
    tokens = col("tokens")
    n_tokens = col("n_tokens")
    line_features = {"leaf": _leaf_key(tokens, config), "n_tokens": size(tokens)}
    token_rows = (
        _with_tokens(lines)
        .withColumns(line_features)
        .select(
            "digest",
            "first_no",
            *line_features,
            posexplode(tokens).alias("at", "token")
        )
        .withColumns(
            {"place": xxhash64("leaf", "at"), "cell": xxhash64("leaf", "at", "token")}
        )
    )
    token_support = token_rows.groupBy("place", "cell").agg(count("*").alias("support"))
    frequent_tokens = materialize(
        token_support.filter(col("support") >= config.min_texts)
    )
    top_token = F.max(struct("support", "cell"))["cell"].alias("commonest")
    with_top_token = lookup_join(
        token_rows, frequent_tokens.groupBy("place").agg(top_token), "place"
    )
    token_stats = struct("support", "at", "cell", "commonest")
    max_word_support = F.max(when(col("token") != WILDCARD, col("support"))).alias(
        "word_support"
    )
    ranked = (
        lookup_join(
            with_top_token,
            frequent_tokens,
            "place",
            "cell",
            how="left",
            skewed_like=token_rows,
        )
        .groupBy("digest", "first_no", *line_features)
        .agg(
            sort_array(collect_list(token_stats), asc=False).alias("ranked"),
            max_word_support,
        )
    )
    n_required = greatest(
        ceil(n_tokens * config.similarity).cast("int"),
        least(n_tokens, lit(config.min_fixed)),
    )
    cutoff_support = get("ranked", n_required - 1)["support"]
    word_support = col("word_support")
    cluster_size = least(cutoff_support, word_support)

    def is_fixed(stats: Column) -> Column:
        return 2 * stats["support"] > cluster_size

    def xor_token_hash(acc: Column, stats: Column) -> Column:
        return acc.bitwiseXOR(
            when(is_fixed(stats), stats["cell"]).otherwise(stats["commonest"])
        )

    variable_positions = array_except(
        sequence(lit(0), n_tokens - 1), F.filter("ranked", is_fixed)["at"]
    )
    cluster_key = aggregate("ranked", col("leaf"), xor_token_hash)
    return ranked.filter(cutoff_support.isNotNull() & word_support.isNotNull()).select(
        "digest",
        "first_no",
        cluster_key.alias("cluster"),
        variable_positions.alias("fields"),
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        digest_of(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _with_tokens(lines: DataFrame) -> DataFrame:
    words = split_words(col("line"))
    tokens = when(
        col("line").rlike(_VARIABLE_TOKEN_PATTERN), transform(words, _mask_token)
    ).otherwise(words)
    return with_struct_fields(lines, struct(tokens.alias("tokens")))


def _mask_token(token: Column) -> Column:
    return when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _leaf_key(tokens: Column, config: TemplateTreeConfig) -> Column:
    return xxhash64(size(tokens), F.slice(tokens, 1, config.leading_tokens))
