"""Extract the main text of web pages using wrapper induction over all pages of each host.

Pages are scanned twice. The first pass keeps only their tokens and discards the text. Spark counts the element names
and texts shared by a host's distinct pages, aligns their tokens in branches of bounded size, and merges the branches
with a tree reduction. The second pass matches each page against its host's wrapper.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.functions.sql import literal
from docketry.llm.batches import (
    SLICE_BYTES,
    Carried,
    map_rows,
    broadcast_lazy,
    split_batches,
    text_of,
)
from docketry.llm.expressions import generalise
from docketry.llm.html_tokens import parse_page
from docketry.llm.wrappers import ANY_PAGE_FINGERPRINT, Template, Wrapper, features_of
from docketry.operators.joins import Lookup
from docketry.sources.folder import Folder

PAGES_PER_BRANCH = 1000
FAN_IN = 64

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*+)\s*(?:[/?#:]|$)"
_HOST_EXPR = (
    f"coalesce(lower(regexp_extract(url, {literal(_HOST_PATTERN)}, 1)), '') AS host"
)
_TOKENS_AND_FEATURES_SCHEMA = "document string, features map<bigint, bigint>"
_WRAPPER_CACHE_SIZE = 64


def infer_wrappers(pages: DataFrame, min_template_share: float = 0.05) -> DataFrame:
    """Return a materialized table of ``host`` and ``wrapper`` (JSON, see ``Wrapper``), inferred from ``url`` and ``html``.

    Pages are deduplicated by their tokens, and hosts with only one distinct page get no wrapper. A name or text can be
    part of a template if it appears on at least ``min_template_share`` of the host's pages. Pages are aligned in hash
    order, so the result is independent of partitioning. The cost is linear in the number of pages.
    """
    spark = pages.sparkSession
    html_df = pages.selectExpr(_HOST_EXPR, f"{text_of('html')} AS html").where(
        "host != ''"
    )
    with Folder.temporary(spark, "page-tokens") as scratch:
        parsed_df = map_rows(
            html_df,
            _extract_tokens_and_features,
            ["html"],
            _TOKENS_AND_FEATURES_SCHEMA,
            ["host"],
        )
        distinct_pages = scratch.store(
            parsed_df.withColumn("features", F.map_entries("features")).distinct()
        )
        feature_counts = scratch.store(_find_shared_features(distinct_pages))
        host_sizes = feature_counts.where(
            f"feature = {ANY_PAGE_FINGERPRINT}"
        ).selectExpr("host", "pages AS size")
        hosts = Lookup.measured(
            host_sizes.selectExpr("*", f"ceil(size / {PAGES_PER_BRANCH}) AS branches")
        )

        # The minimum share bounds the number of features collected per host, regardless of its page count.
        frequent_df = hosts.join_to(feature_counts, "host", ["feature"], "inner").where(
            f"pages >= {min_template_share}D * size"
        )
        features_json = F.expr(
            "to_json(collect_list(array(feature, around, pages))) AS document"
        )
        explode_branches = "explode(sequence(0, branches - 1)) AS branch"
        templates = (
            frequent_df.groupBy("host", "branches")
            .agg(features_json)
            .selectExpr("host", explode_branches, "document")
        )
        hashed_df = distinct_pages.selectExpr(
            "host", "document", "xxhash64(document) AS turn"
        )
        joined_df = hosts.join_to(hashed_df, "host", ["turn"], "inner")
        bucketed_df = joined_df.selectExpr(
            *hashed_df.columns, "pmod(turn, branches) AS branch"
        )
        wrappers = _aggregate_by_branch(
            bucketed_df.unionByName(templates, allowMissingColumns=True),
            _induce_wrapper,
        )

        num_branches = hosts.table.selectExpr("coalesce(max(branches), 1)").first()[0]
        while num_branches > 1:
            partials = wrappers.selectExpr(
                "host", "document", "branch AS turn", f"branch div {FAN_IN} AS branch"
            )
            wrappers, num_branches = _aggregate_by_branch(
                partials, _merge_wrappers
            ), math.ceil(num_branches / FAN_IN)
        return Folder.scratch(spark, "wrappers").store(
            wrappers.selectExpr("host", "document AS wrapper")
        )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each page's ``keep`` columns and its ``text``: the article's blocks joined by single spaces.

    ``wrappers`` are inferred from ``pages`` if not provided. A page with no usable url, or whose host has no wrapper,
    falls back to a wrapper inferred from that page alone. Null or empty html yields an empty string. Pages are parsed in
    full, even if very long, deeply nested or malformed. If containers tie as the article, the first is chosen.

    Duplicate rows each get their text without affecting other rows, and empty input yields empty output. The result
    replaces any ``keep`` column named ``text``. Pages are shuffled only if the wrappers are too large to broadcast.
    """
    passthrough = Carried.beside(keep, ["text"])
    rows = pages.selectExpr(
        *passthrough.hidden, _HOST_EXPR, "url", f"{text_of('html')} AS html"
    )
    lookup = Lookup.measured(
        (infer_wrappers(pages) if wrappers is None else wrappers).select(
            "host", "wrapper"
        )
    )
    extract = (
        _extract_with_broadcast
        if lookup.fits_broadcast
        else _extract_with_salted_shuffle
    )
    return extract(rows, lookup.table, passthrough.aliases).toDF(
        *passthrough.names, "text"
    )


def extract_page_text(markup: str, wrapper: Wrapper | None = None) -> str:
    """Extract the main text of a single page."""
    page = parse_page(markup)
    return (wrapper or Wrapper.of_page(page)).text_of(page)


def _extract_tokens_and_features(markups: pa.Array) -> tuple[list[str], list[dict]]:
    token_streams = [parse_page(markup).tokens for markup in markups.to_pylist()]
    return [
        json.dumps(tokens, separators=(",", ":")) for tokens in token_streams
    ], list(map(features_of, token_streams))


def _find_shared_features(distinct_pages: DataFrame) -> DataFrame:
    """Return each ``feature`` on multiple ``pages`` of a host. For texts, ``around`` is the enclosing name common to all."""
    around_expr = (
        f"if(min(around) != max(around), {ANY_PAGE_FINGERPRINT}, min(around)) AS around"
    )
    exploded_df = distinct_pages.selectExpr(
        "host", "inline(features) AS (feature, around)"
    )
    return (
        exploded_df.groupBy("host", "feature")
        .agg(F.expr(around_expr), F.expr("count(*) AS pages"))
        .where("pages > 1")
    )


def _induce_wrapper(documents: Iterator[str]) -> Wrapper:
    """Induce a wrapper from JSON documents: first the host's frequent features, then one token stream per page."""
    template = Template.of(json.loads(next(documents)))
    return Wrapper(
        template,
        reduce(
            generalise,
            (template.expression(json.loads(tokens)) for tokens in documents),
        ),
    )


def _merge_wrappers(documents: Iterator[str]) -> Wrapper:
    first = Wrapper.from_json(next(documents))
    other_expressions = (
        Wrapper.from_json(document).expression for document in documents
    )
    return Wrapper(
        first.template, reduce(generalise, other_expressions, first.expression)
    )


def _aggregate_by_branch(
    rows: DataFrame, combine: Callable[[Iterator[str]], Wrapper]
) -> DataFrame:
    """Build one wrapper per ``host`` and ``branch``, streaming its documents to ``combine`` in ``turn`` order, nulls first."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        records = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "document")
        )
        for (host, branch), group in groupby(records, itemgetter("host", "branch")):
            document = combine(map(itemgetter("document"), group)).to_json()
            buffer.append({"host": host, "branch": branch, "document": document})
            if (buffer_size := buffer_size + len(document)) >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    sorted_df = rows.repartition("host", "branch").sortWithinPartitions(
        "host", "branch", "turn"
    )
    return sorted_df.drop("turn").mapInArrow(
        aggregate_partition, "host string, branch bigint, document string"
    )


def _extract_with_broadcast(
    rows: DataFrame, wrappers: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Extract text using broadcast wrappers. A join would copy a potentially large wrapper to every page of its host."""
    wrapper_json = dict(
        zip(*wrappers.dropna().toArrow().to_pydict().values(), strict=True)
    )
    get_broadcast = broadcast_lazy(
        rows.sparkSession,
        lambda: (wrapper_json, lru_cache(_WRAPPER_CACHE_SIZE)(Wrapper.from_json)),
    )

    def extract_batch(markups: pa.Array, hosts: pa.Array) -> list:
        (json_by_host, parse), texts = get_broadcast(), [""] * len(markups)
        for i, host in sorted(enumerate(hosts.to_pylist()), key=itemgetter(1)):
            texts[i] = extract_page_text(
                markups[i].as_py(),
                parse(json_by_host[host]) if host in json_by_host else None,
            )
        return [texts]

    return map_rows(rows, extract_batch, ["html", "host"], "text string", keep)


def _extract_with_salted_shuffle(
    rows: DataFrame, wrappers: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Extract text after salting hosts to avoid skew, with a copy of the wrapper sorted first in each salted group."""
    num_salts = 4 * math.isqrt(rows.sparkSession.sparkContext.defaultParallelism)
    salted_df = rows.selectExpr(
        *keep,
        "host",
        "html",
        f"int(pmod(xxhash64(url, html), {num_salts})) AS salt",
        "true AS page",
    )
    explode_salts = f"explode(sequence(0, {num_salts - 1})) AS salt"
    replicated_wrappers = wrappers.dropna().selectExpr(
        "host", "wrapper AS document", explode_salts, "false AS page"
    )
    combined_df = salted_df.withColumnRenamed("html", "document").unionByName(
        replicated_wrappers, allowMissingColumns=True
    )

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        wrapper_by_host: dict[str, Wrapper] = {}
        for batch in split_batches(batches, "document"):
            texts = []
            for row in batch.select(["host", "document", "page"]).to_pylist():
                if row["page"]:
                    texts.append(
                        extract_page_text(
                            row["document"], wrapper_by_host.get(row["host"])
                        )
                    )
                else:
                    wrapper_by_host = {row["host"]: Wrapper.from_json(row["document"])}
            passthrough_columns = [batch[name].filter(batch["page"]) for name in keep]
            yield pa.record_batch(
                [*passthrough_columns, pa.array(texts, pa.string())], [*keep, "text"]
            )

    sorted_df = combined_df.repartition("host", "salt").sortWithinPartitions(
        "host", "salt", "page"
    )
    return sorted_df.mapInArrow(
        extract_partition,
        StructType(combined_df.schema.fields[: len(keep)]).add("text", "string"),
    )
