"""Resolve "not modified" revisits in web archives to the full responses that they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import materialised

SLOT_SECONDS = 3_600
# Headers that describe the stored body or one connection; a revisit does not change them.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Host in lower case without www and default port, path, sorted query; no scheme and no fragment."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    rest = F.regexp_replace(plain, "^(?i:https?)://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(rest, "^[^/?]*", 0)), "^www\\.", ""), ":(80|443)$", "")
    path = F.regexp_extract(rest, "^[^/?]*([^?]*)", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, "\\?(.*)$", 1), "&")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case the first one counts."""
    pairs = F.transform(F.map_entries(headers), lambda h: F.struct(F.lower(h["key"]).alias("key"), h["value"].alias("value")))
    first = F.filter(pairs, lambda h, i: F.array_position(F.transform(pairs, lambda x: x["key"]), h["key"]) == i + 1)
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def latest_responses(records: DataFrame) -> DataFrame:
    """Each revisit with the latest earlier full response of its URL, as ``known``.

    An as-of join in two steps, so that a URL fetched without end fills no single task: within an
    hour's records, and over one summary row for each hour that has a response.
    """
    order = [F.col("ts"), F.col("record_id")]
    slotted = records.withColumn("slot", F.floor(F.unix_timestamp("ts") / SLOT_SECONDS))
    full = F.when(F.col("is_full"), F.struct("record_id", "etag", "modified"))
    earlier = Window.partitionBy("page", "slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = slotted.withColumn("known", F.last(full, ignorenulls=True).over(earlier)).where(~F.col("is_full"))
    hours = slotted.groupBy("page", "slot").agg(F.max_by(full, F.when(F.col("is_full"), F.struct(*order))).alias("last"))
    before = Window.partitionBy("page").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("page", "slot", F.last("last", ignorenulls=True).over(before).alias("carried"))
    return (within.join(carried, ["page", "slot"], "left")
            .withColumn("known", F.coalesce("known", "carried")).drop("carried", "slot"))


def one_for_each(rows: DataFrame, key: str) -> DataFrame:
    """The rows with one for each key.  Only rows whose key repeats are gathered by it.

    The join that follows then has a plain shuffle on both sides, so a response with very many
    revisits is split over tasks.
    """
    repeated = materialised(rows.groupBy(key).count().where(F.col("count") > 1).select(key))
    if repeated.isEmpty():
        return rows
    return rows.join(repeated, key, "left_anti").union(rows.join(repeated, key, "left_semi").dropDuplicates([key]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit, with the body and headers that the client would have seen.

    ``records``: record_id, url, ts (timestamp), status, headers (map) and payload.  Status 304 is a
    revisit and 200 a full response; others are ignored.  ``outcome`` is "resolved"; "changed" if an
    ETag, or without one a Last-Modified, differs from that of the latest earlier response;
    "unverified" if the revisit has one of them but that response has none to compare; or
    "unknown" without such a response, a URL or a time.  Only resolved rows have refers_to, payload
    and merged headers; the others keep their own headers.  Records of one time are ordered by id.
    """
    facts = (records.where(F.col("status").isin(200, 304))
             .select("record_id", "url", "ts", canonical_url(F.col("url")).alias("page"), (F.col("status") == 200).alias("is_full"),
                     lower_names(F.col("headers")).alias("headers"))
             .withColumns({"etag": F.regexp_replace(F.col("headers")["etag"], "^W/", ""), "modified": F.col("headers")["last-modified"],
                           "headers": F.when(~F.col("is_full"), F.col("headers"))}))
    placed = F.col("page").isNotNull() & F.col("ts").isNotNull()
    found = latest_responses(facts.where(placed)).unionByName(facts.where(~placed & ~F.col("is_full")), allowMissingColumns=True)
    same = F.coalesce(F.col("etag") == F.col("known.etag"), F.col("modified") == F.col("known.modified"),
                      F.when(F.col("etag").isNull() & F.col("modified").isNull(), True))
    outcome = F.when(F.col("known").isNull(), "unknown").when(same, "resolved").when(same.isNull(), "unverified").otherwise("changed")
    revisits = (found.withColumn("outcome", outcome)
                .select("record_id", "url", "ts", "headers", "outcome",
                        F.when(F.col("outcome") == "resolved", F.col("known.record_id")).alias("refers_to")))
    bodies = one_for_each(records.where(F.col("status") == 200).select(
        F.col("record_id").alias("refers_to"), lower_names(F.col("headers")).alias("stored"), "payload"), "refers_to")
    news = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    old = F.map_filter("stored", lambda name, _: ~F.map_contains_key(news, name))
    return (revisits.join(bodies, "refers_to", "left")
            .select("record_id", "url", "ts", "outcome", "refers_to",
                    F.when(F.col("stored").isNotNull(), F.map_concat(old, news)).otherwise(F.col("headers")).alias("headers"), "payload"))
