"""Invoice collection: match worklist numbers to the register, check and name documents.

Every worklist entry keeps its own row from start to end, so one entry's
failure never hides another's. Document bodies are reduced to small columns
(status, size, customer slug) where they are stored, so bulky content never
crosses a shuffle until the final write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quintal.functions import documents as doc
from quintal.operators.rankings import global_position, rank_within
from quintal.runtime import reuse
from quintal.sources import documents as docsrc

# Failure reasons of a worklist entry, in the order the checks run.
ERRORS = ["not_found", "not_pdf_url", "no_document", "bad_status"]
# How the names of documents without a readable customer begin.
STAGING = "Factura_"
# Lengths of the substrings that the permissive lookup indexes; a number uses the longest that fits.
GRAM_LENGTHS = [0, 1, 2, 3, 4, 6, 8, 12, 16]
LOOKUP_COLUMNS = ["file_name", "seq", "invoice_no", "found", "page_id", "row_pos", "url"]


def _match_columns(m: Column, extra: tuple[str, ...] = ()) -> list[Column]:
    return [m.isNotNull().alias("found"), m["page_id"].alias("page_id"),
            m["row_pos"].alias("row_pos"), *[m[c].alias(c) for c in extra],
            m["url"].alias("url")]


def invoice_lookup(entries: DataFrame, register: DataFrame) -> DataFrame:
    """First register row (by page, position) whose invoice number equals the entry's.

    The register is reduced to one row per number before the join, so a number
    listed on many pages costs one row.
    """
    first = register.filter(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        F.min(F.struct("page_id", "row_pos", "url")).alias("m"))
    joined = entries.join(first, "invoice_no", "left")
    return joined.select("file_name", "seq", "invoice_no", *_match_columns(F.col("m")))


def _gram_length(text: Column) -> Column:
    """The longest indexed length that fits into a text."""
    return F.element_at(F.filter(F.array(*map(F.lit, GRAM_LENGTHS)), lambda q: q <= F.length(text)), -1)


def _grams(text: Column, lengths: list[int]) -> Column:
    """The distinct substrings of a text that have one of the lengths."""
    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - n + 1)
        return F.when(F.length(text) >= n, F.transform(starts, lambda i: text.substr(i, F.lit(n)))).otherwise(F.array())

    return F.array_distinct(F.flatten(F.array(*map(of_length, lengths))))


def invoice_lookup_contains(entries: DataFrame, register: DataFrame) -> DataFrame:
    """First register row whose text contains the entry's number anywhere (case-sensitive).

    Register rows are indexed by their substrings of a few fixed lengths. A number
    is looked up through its rarest indexed substring, and the rows found there
    are checked for the whole number. So the work follows the register's size and
    the rows that share a rare substring, never register times worklist; a long
    junk line in a worklist costs its own substrings. An empty number is found in
    the first row with text, a null number nowhere.
    """
    numbers = entries.select("invoice_no").where("invoice_no IS NOT NULL").distinct()
    lengths = sorted(r[0] for r in numbers.select(_gram_length(F.col("invoice_no"))).distinct().collect())
    rows = reuse(register.select("page_id", "row_pos", F.col("invoice_no").alias("matched_no"), "url", "row_text")
                 .where("row_text IS NOT NULL"))
    wanted = numbers.select("invoice_no", F.explode(F.filter(
        _grams(F.col("invoice_no"), lengths or [0]),
        lambda gram: F.length(gram) == _gram_length(F.col("invoice_no")))).alias("gram"))
    # Only rows of wanted substrings are kept, so this grows with the register at most.
    places = reuse(rows.select("page_id", "row_pos", F.explode(_grams(F.col("row_text"), lengths or [0])).alias("gram"))
                   .join(wanted.select("gram").distinct(), "gram", "left_semi"))
    known = places.groupBy("gram").agg(F.count("*").alias("n"), F.min(F.struct("page_id", "row_pos")).alias("first"))
    rarest = wanted.join(known, "gram", "left").groupBy("invoice_no").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram", "first")).alias("by")).where("by.n > 0")
    whole = F.length("by.gram") == F.length("invoice_no")
    direct = rarest.where(whole).select("invoice_no", "by.first.*")
    candidates = rarest.where(~whole).select("invoice_no", F.col("by.gram").alias("gram")).join(places, "gram").drop("gram")
    hits = (direct.unionByName(candidates).join(rows, ["page_id", "row_pos"]).where(F.contains("row_text", "invoice_no"))
            .groupBy("invoice_no").agg(F.min(F.struct("page_id", "row_pos", "matched_no", "url")).alias("m")))
    joined = entries.join(hits, "invoice_no", "left")
    return joined.select("file_name", "seq", "invoice_no",
                         *_match_columns(F.col("m"), ("matched_no",)))


def lookup(entries: DataFrame, register: DataFrame, match: str = "exact") -> DataFrame:
    """Register match of every entry: ``match`` is 'exact' or 'contains'."""
    if match == "exact":
        return invoice_lookup(entries, register)
    if match == "contains":
        return invoice_lookup_contains(entries, register).drop("matched_no")
    raise ValueError(f"match must be 'exact' or 'contains', not {match!r}")


def document_index(documents: DataFrame) -> DataFrame:
    """Per fetched URL: status and body size, without the body."""
    return documents.select("url", "http_status",
                            F.length("content").cast("bigint").alias("n_bytes"),
                            F.lit(True).alias("has_document"))


def attach_document(lookup: DataFrame, documents: DataFrame) -> DataFrame:
    """Each found entry with a link, with what was fetched from it."""
    linked = lookup.filter(F.col("url").isNotNull()).select("file_name", "seq", "url")
    joined = linked.join(document_index(documents), "url", "left")
    return joined.select("file_name", "seq", "url",
                         F.coalesce("has_document", F.lit(False)).alias("has_document"),
                         "http_status", "n_bytes")


def document_checks(lookup: DataFrame, documents: DataFrame) -> DataFrame:
    """The first failing check of each entry (null when collectable) and ``ok``.

    Entries without a link match no document. They are dealt by their own place in
    the worklist, so that no task gets all of them, however many were not found.
    """
    fetched = document_index(documents).withColumnRenamed("url", "document_url")
    own_place = F.concat_ws(" ", F.lit("no link"), "file_name", "seq")
    dealt = lookup.withColumn("dealt_by", F.coalesce("url", own_place))
    joined = dealt.join(fetched, (F.col("dealt_by") == F.col("document_url")) & F.col("url").isNotNull(), "left")
    error = (F.when(~F.col("found"), "not_found")
             .when(~doc.is_pdf_url(F.col("url")), "not_pdf_url")
             .when(F.col("has_document").isNull(), "no_document")
             .when(~docsrc.is_fetched(F.col("http_status")), "bad_status"))
    return joined.select("file_name", "seq", "invoice_no", "url", error.alias("error")).select(
        "file_name", "seq", "invoice_no", F.col("error").isNull().alias("ok"), "error", "url")


def document_slugs(documents: DataFrame) -> DataFrame:
    """Customer slug of every fetched document, computed where the document is stored."""
    return docsrc.extract_customer(docsrc.first_page_text(documents)).select("url", "slug")


def document_names(checks: DataFrame, documents: DataFrame) -> DataFrame:
    """Intended file name of each collectable entry.

    ``customer``: SLUG_NUMBER.pdf; ``staging`` (no readable name):
    Factura_NUMBER_<file name of the matched register link>.
    """
    ok = checks.filter("ok").select("file_name", "seq", "invoice_no", "url")
    named = ok.join(document_slugs(documents), "url", "left")
    has_slug = F.coalesce(F.col("slug"), F.lit("")) != ""
    staging = F.concat(F.lit(STAGING), "invoice_no", F.lit("_"), doc.url_file_name(F.col("url")))
    return named.select(
        "file_name", "seq", "invoice_no",
        F.when(has_slug, "customer").otherwise("staging").alias("name_kind"),
        F.when(has_slug, F.concat("slug", F.lit("_"), "invoice_no", F.lit(".pdf")))
        .otherwise(staging).alias("base_name"),
        "url",
    )


# Unique names ---------------------------------------------------------------
#
# A customer row with stem S takes the first free name of S.pdf, S_1.pdf, S_2.pdf, ...,
# its slots 0, 1, 2, ... Slots never become free again, so the j-th row of a stem takes
# the j-th slot that isn't blocked. Slots are blocked by files in the folder and by
# other stems: if P and P_k are both stems of the run, the name P_k.pdf is P's slot k
# and P_k's slot 0. It goes to whichever gets there first: the first row of P_k, or the
# row of P that finds all slots before k taken. Which row that is depends on the names
# contested before, so all are decided again in rounds until none changes. No step
# needs all rows of a stem, or of stems that share names, in one task.

SUFFIXED = r"^(.*)_([1-9][0-9]{0,17})$"


def _stem(base_name: Column) -> Column:
    return F.regexp_replace(base_name, r"\.pdf$", "")


def _existing_slots(existing: DataFrame) -> DataFrame:
    """(stem, slot) pairs each existing .pdf name occupies."""
    pdf = existing.filter(F.col("file_name").endswith(".pdf")).select(
        _stem(F.col("file_name")).alias("name"))
    bare = pdf.select(F.col("name").alias("stem"), F.lit(0).cast("bigint").alias("slot"))
    suffixed = pdf.filter(F.regexp_like("name", F.lit(SUFFIXED))).select(
        F.regexp_extract("name", SUFFIXED, 1).alias("stem"),
        F.regexp_extract("name", SUFFIXED, 2).cast("bigint").alias("slot"))
    return bare.unionByName(suffixed)


def _slot_name(stem: Column, slot: Column) -> Column:
    return F.when(slot == 0, F.concat(stem, F.lit(".pdf"))).otherwise(
        F.concat(stem, F.lit("_"), slot.cast("string"), F.lit(".pdf")))


def _contested_names(rows: DataFrame, occupied: DataFrame) -> DataFrame:
    """Free names that two stems of the run can take, with the first row of the stem that is called so."""
    stems = rows.groupBy("stem").agg(F.min("row").alias("asked"))
    free = stems.join(occupied.filter("slot = 0"), "stem", "left_anti").filter(
        F.regexp_like("stem", F.lit(SUFFIXED)))
    return free.select(
        F.regexp_extract("stem", SUFFIXED, 1).alias("parent"),
        F.regexp_extract("stem", SUFFIXED, 2).cast("bigint").alias("slot"),
        F.col("stem").alias("child"), "asked",
    ).join(stems.select(F.col("stem").alias("parent")), "parent", "left_semi").withColumn("to_parent", F.lit(False))


def _slots_with_claims(occupied: DataFrame, contested: DataFrame) -> DataFrame:
    """Every slot that may be blocked, whether it is, and how many blocked ones its stem has before it."""
    slots = occupied.select("stem", "slot", F.lit(True).alias("blocked")).unionByName(
        contested.select(F.col("parent").alias("stem"), "slot", (~F.col("to_parent")).alias("blocked"))).unionByName(
        contested.select(F.col("child").alias("stem"), F.lit(0).cast("bigint").alias("slot"),
                         F.col("to_parent").alias("blocked")))
    before = Window.partitionBy("stem").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return slots.withColumn("before", F.coalesce(F.count_if("blocked").over(before), F.lit(0)))


def _settle_contested_names(rows: DataFrame, occupied: DataFrame) -> DataFrame:
    """The contested names, each with whether its parent stem gets there first."""
    contested = reuse(_contested_names(rows, occupied))
    changed = not contested.isEmpty()
    while changed:
        # The parent's row that would take the slot if it were free.
        reached = _slots_with_claims(occupied, contested).select(
            F.col("stem").alias("parent"), "slot", (F.col("slot") - F.col("before")).alias("j"))
        takers = rows.select(F.col("stem").alias("parent"), "j", "row")
        decided = reuse(contested.withColumnRenamed("to_parent", "was").join(reached, ["parent", "slot"]).join(
            takers, ["parent", "j"], "left").select(
            "parent", "slot", "child", "asked", "was",
            F.coalesce(F.col("row") < F.col("asked"), F.lit(False)).alias("to_parent")))
        changed = not decided.filter("was != to_parent").isEmpty()
        contested = decided.drop("was")
    return contested


def unique_file_names(names: DataFrame, existing: DataFrame) -> DataFrame:
    """Final names: customer names made unique against the folder and earlier entries.

    Staging names are kept as they are, so several entries may share one.
    The name rows (one small row per collectable entry) are checkpointed
    first: every branch below reads them, and none should repeat the lookup
    and document parsing behind them.
    """
    names = reuse(names.select("file_name", "seq", "invoice_no", "name_kind", "base_name"))
    staging = names.filter(F.col("name_kind") == "staging").select(
        "file_name", "seq", "invoice_no", F.col("base_name").alias("saved_name"))
    customer = names.filter(F.col("name_kind") == "customer").select(
        _stem(F.col("base_name")).alias("stem"), F.struct("file_name", "seq").alias("row"), "invoice_no")
    rows = rank_within(customer, "stem", [F.col("row").asc()], "j")
    occupied = reuse(_existing_slots(existing).distinct().join(customer.select("stem").distinct(), "stem", "left_semi"))
    contested = _settle_contested_names(rows, occupied)

    # A blocked slot stands before the row that would have taken it; a row's place
    # among its stem's rows and blocked slots is then its own slot.
    blocked = _slots_with_claims(occupied, contested).filter("blocked").select(
        "stem", (F.col("slot") - F.col("before")).alias("j"))
    placed = rank_within(rows.unionByName(blocked, allowMissingColumns=True), "stem",
                         [F.col("j").asc(), F.col("row").asc_nulls_first()], "slot")
    named = placed.filter(F.col("row").isNotNull()).select(
        "row.file_name", "row.seq", "invoice_no", _slot_name(F.col("stem"), F.col("slot")).alias("saved_name"))
    return named.unionByName(staging)


def outcomes(checks: DataFrame, unique: DataFrame) -> DataFrame:
    """One outcome per worklist entry: status, final name when ok, error when failed."""
    named = checks.join(unique.select("file_name", "seq", "saved_name"),
                        ["file_name", "seq"], "left")
    return named.select(
        "file_name", "seq", "invoice_no",
        F.when(F.col("ok"), "ok").otherwise("failed").alias("status"),
        F.when(F.col("ok"), F.col("saved_name")).alias("saved_name"),
        "error", "url",
    )


def run_summary(outcome_rows: DataFrame) -> DataFrame:
    """Exactly two rows: ok and failed counts, zeros included. Document checks do as well as outcomes."""
    counts = outcome_rows.agg(
        F.count_if(F.col("error").isNull()).alias("ok"),
        F.count_if(F.col("error").isNotNull()).alias("failed"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("ok").alias("status"), F.col("ok").cast("bigint").alias("n")),
        F.struct(F.lit("failed").alias("status"), F.col("failed").cast("bigint").alias("n")),
    )).alias("r")).select("r.status", "r.n")


def failure_reasons(outcome_rows: DataFrame) -> DataFrame:
    """Exactly four rows: failed outcomes per reason, zeros included."""
    counts = outcome_rows.agg(*[F.count_if(F.col("error") == e).alias(e) for e in ERRORS])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(e).alias("error"), F.col(e).cast("bigint").alias("n")) for e in ERRORS
    ])).alias("r")).select("r.error", "r.n")


def invoice_link_mismatches(register: DataFrame) -> DataFrame:
    """Register rows whose link carries another invoice's number than the row.

    A link number is a whole run of digits behind the host that is as long as the
    row's number. Links without one say nothing and are left out.
    """
    path = F.regexp_replace("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?", "")
    linked = F.filter(F.regexp_extract_all(path, F.lit("([0-9]+)"), 1),
                      lambda n: F.length(n) == F.length("invoice_no"))
    rows = register.filter(F.regexp_like("invoice_no", F.lit(r"^[0-9]+\z"))).withColumn("linked", linked)
    other = rows.filter((F.size("linked") > 0) & ~F.array_contains("linked", F.col("invoice_no")))
    return other.select("page_id", "row_pos", "invoice_no", F.col("linked")[0].alias("linked_no"), "url")


def _documented_numbers(existing: DataFrame) -> DataFrame:
    """Every number that a file in the invoice folder can stand for.

    NAME_NUMBER.pdf and NAME_NUMBER_2.pdf hold a customer's invoice, and
    Factura_NUMBER_<file> one without a readable name. A number may have '_' too.
    """
    pdf = existing.filter(F.col("file_name").endswith(".pdf"))
    parts, at = F.col("parts"), F.col("at")
    cuts = F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("at")
    staging = pdf.filter(F.col("file_name").startswith(STAGING)).select(
        F.split(F.substr("file_name", F.lit(len(STAGING) + 1)), "_").alias("parts"))
    stem = _stem(F.col("file_name"))
    named = pdf.filter(~F.col("file_name").startswith(STAGING)).select(F.explode(F.array_distinct(
        F.array(stem, F.regexp_replace(stem, r"_[0-9]+\z", "")))).alias("stem")).select(
        F.split("stem", "_").alias("parts"))
    before = staging.filter(F.size(parts) > 1).select("parts", cuts).select(
        F.array_join(F.slice(parts, F.lit(1), at), "_").alias("invoice_no"))
    after = named.filter(F.size(parts) > 1).select("parts", cuts).filter((at > 1) | (parts[0] != "")).select(
        F.array_join(F.slice(parts, at + 1, F.size(parts)), "_").alias("invoice_no"))
    return before.union(after).distinct()


def missing_invoices(register: DataFrame, existing: DataFrame) -> DataFrame:
    """The register's invoices without a document in the folder, in the order of their first rows."""
    first = register.filter(F.col("invoice_no") != "").groupBy("invoice_no").agg(
        F.min(F.struct("page_id", "row_pos", "url")).alias("m"))
    missing = first.join(_documented_numbers(existing), "invoice_no", "left_anti").select("invoice_no", "m.*")
    placed = global_position(missing, [F.col("page_id").asc(), F.col("row_pos").asc()])
    return placed.select((F.col("position") - 1).alias("seq"), "invoice_no", "page_id", "row_pos", "url")


def register_duplicates(register: DataFrame) -> DataFrame:
    """Invoice numbers listed on more than one register row, to audit the search results.

    Per number: how many rows and pages list it, how many distinct links they
    carry, and the first listing (the one a lookup uses). Numbers whose rows
    link to different documents are the ones whose collected file may depend on
    which listing is used.
    """
    listed = register.filter(F.col("invoice_no").isNotNull())
    per_number = listed.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("page_id").alias("pages"),
        F.count_distinct("url").alias("urls"),
        F.min(F.struct("page_id", "row_pos")).alias("first"),
    )
    return per_number.filter(F.col("rows") > 1).select(
        "invoice_no", "rows", "pages", "urls",
        F.col("first.page_id").alias("first_page_id"), F.col("first.row_pos").alias("first_row_pos"))
