"""Namespace-aware parsing of XML columns.

Spark's `xpath` functions ignore namespaces, reparse the document for every field and fail the job on malformed
input. Here, simple documents take a regex fast path in the JVM, and only the rest are sent to a
full parser in Arrow batches.
"""

import re
from collections.abc import Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MALFORMED = "malformed_xml"
UNEXPECTED_ROOT = "other_root_or_namespace"

# Text that an XML parser returns verbatim: no markup, entities, carriage returns or forbidden characters.
_LITERAL_TEXT = r"[^<>&\x00-\x08\x0b-\x1f\ufffe\uffff]*+"
_SPACE = r"[ \t\r\n]*+"


def is_plain_xml(document: Column, namespace: str, root: str) -> Column:
    """Check whether a document is just `root`, with the given default namespace and only literal-text children."""
    root = re.escape(root)
    namespace = re.escape(namespace)
    child_pattern = rf"<([A-Za-z]\w*+)>{_LITERAL_TEXT}</\1>"
    return document.rlike(
        rf'^<{root} xmlns="{namespace}">{_SPACE}(?:{child_pattern}{_SPACE})*+</{root}>\z'
    )


def plain_xml_children(document: Column, elements: Sequence[str]) -> Column:
    """Extract the same `texts` as `parse_xml_children` by regex. The document must satisfy `is_plain_xml`."""
    return F.array(
        *(
            F.regexp_extract_all(document, F.lit(f"<{re.escape(name)}>([^<]*+)"))
            for name in elements
        )
    )


def parse_xml_children(
    document: Column, namespace: str, root: str, elements: Sequence[str]
) -> Column:
    """Parse XML into a struct of `reason` and `texts`, the root's child texts for each name in `elements`.

    `reason` is null for a well-formed document with the expected root and namespace, under any prefix.
    Otherwise it holds an error code, and `texts` is null. A null document returns null.
    """
    prefix = f"{{{namespace}}}" if namespace else ""
    root_tag = prefix + root
    tags = [prefix + element for element in elements]
    result_type = pa.struct(
        [("reason", pa.string()), ("texts", pa.list_(pa.list_(pa.string())))]
    )

    # Nested functions are pickled by value, so the package need not be installed on the executors.
    def parse_document(text: str) -> tuple[str | None, list[list[str]] | None]:
        try:
            tree = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            return MALFORMED, None
        if tree.tag != root_tag:
            return UNEXPECTED_ROOT, None
        texts = {tag: [] for tag in tags}
        for child in tree:
            if child.tag in texts:
                texts[child.tag].append("".join(child.itertext()))
        return None, [texts[tag] for tag in tags]

    @F.arrow_udf("reason string, texts array<array<string>>")
    def read_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if text is None else parse_document(text)
                for text in documents.to_pylist()
            ],
            result_type,
        )

    return read_batch(document)
