"""Brochure documents: decoded page text assembled per document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondolake.functions.columns import strip_ws

# Decoded text shorter than this (after stripping) is treated as a scanned page set.
MIN_DIRECT_CHARS = 100
# OCR text is used from these pages only.
OCR_PAGES = (1, 3)


def _stripped_length(c):
    return F.length(strip_ws(c))


def document_text_scan(pages: DataFrame) -> DataFrame:
    """One text per document: pages joined in page order with no separator.

    When the decoded text is nearly empty and the OCR text of pages 1-3 is
    longer, the OCR text is used instead; ``method`` records which.
    A document's pages are one group, so the group is bounded by the size of the
    document itself.
    """
    grouped = pages.groupBy("doc_id").agg(
        F.first("rut").alias("rut"),
        F.first("series").alias("series"),
        F.count("*").cast("int").alias("pages"),
        F.array_sort(F.collect_list(F.struct("page_no", "text", "ocr_text"))).alias("p"),
    )
    direct = F.array_join(F.transform("p", lambda x: F.coalesce(x["text"], F.lit(""))), "")
    ocr = F.array_join(F.transform(
        F.filter("p", lambda x: x["page_no"].between(*OCR_PAGES) & x["ocr_text"].isNotNull()),
        lambda x: x["ocr_text"]), "")
    use_ocr = (_stripped_length(F.col("direct")) < MIN_DIRECT_CHARS) & \
        (_stripped_length(F.col("ocr")) > _stripped_length(F.col("direct")))
    return (grouped.select("doc_id", "rut", "series", "pages", direct.alias("direct"), ocr.alias("ocr"))
            .select("doc_id", "rut", "series", "pages",
                    F.when(use_ocr, "ocr").otherwise("text").alias("method"),
                    F.when(use_ocr, F.col("ocr")).otherwise(F.col("direct")).alias("text")))
