"""Domain definitions shared by all jobs: segment names, key prefixes and countries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SEGMENT_PREFIX = "SEGMENT#"
REFERENCE_PREFIX = "REFERENCE#"
CLIENT_PREFIX = "CLIENT#"

# A listing is stored as one row per segment.
AMENITIES = "SEGMENT#AMENITIES"
ATTRIBUTES = "SEGMENT#ATTRIBUTES"
DESCRIPTION = "SEGMENT#DESCRIPTION"
PRICE = "SEGMENT#PRICE"
METADATA = "SEGMENT#METADATA"
STATE = "SEGMENT#STATE"
MEDIA = "SEGMENT#MEDIA"

# Segments transferred to the catalog. MEDIA goes to search only.
CATALOG_SEGMENTS = (AMENITIES, ATTRIBUTES, DESCRIPTION, PRICE, METADATA, STATE)

# The range keys of a listing's two search documents.
CATALOG_DOCUMENT = "SEGMENT#catalog"
MEDIA_DOCUMENT = "SEGMENT#media"

# Maximum document size accepted by the search store.
DOCUMENT_LIMIT = 400_000


def segment_name(segment: str) -> str:
    """'PRICE' for 'SEGMENT#PRICE'."""
    return segment.removeprefix(SEGMENT_PREFIX)


# A transfer has one step for the reference rows and one per catalog segment.
REFERENCES_STEP = "REFERENCES"
TRANSFER_STEPS = (REFERENCES_STEP, *map(segment_name, CATALOG_SEGMENTS))


@dataclass(frozen=True)
class Country:
    """A country code, with helpers for its keys in the shared tables.

    The code is uppercase in the catalog and lookup tables, and lowercase in the search table.
    """

    code: str

    @classmethod
    def parse(cls, text: str) -> Country:
        """Parse a user-entered country code, ignoring case and surrounding whitespace."""
        code = text.strip().upper()
        if not code.isalpha():
            raise ValueError(f"not a country code: {text!r}")
        return cls(code)

    @property
    def search_code(self) -> str:
        return self.code.lower()

    @property
    def prefix(self) -> str:
        return f"{self.code}#"

    def prefixed(self, column: str) -> Column:
        """Prepend the country prefix to a source key for the shared tables. Null keys stay null."""
        return F.concat(F.lit(self.prefix), column)

    def unprefixed(self, column: str) -> Column:
        """Strip the country prefix to recover the source key. Assumes the prefix is present."""
        return F.substr(column, F.lit(len(self.prefix) + 1))

    def has_catalog_id(self) -> Column:
        return F.startswith("catalog_id", F.lit(self.prefix))

    def has_reference(self) -> Column:
        return F.startswith("pk", F.lit(self.prefix + REFERENCE_PREFIX))

    def has_document(self) -> Column:
        return F.equal_null("country", F.lit(self.search_code))
