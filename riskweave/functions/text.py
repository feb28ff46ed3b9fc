"""String, base64 and JSON expressions that return null for malformed input instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_base64(encoded: Column) -> Column:
    """Decode base64 to text. Whitespace is ignored, padding is optional, and invalid UTF-8 becomes U+FFFD."""

    def try_decode(text: Column) -> Column:
        return F.try_to_binary(text, F.lit("base64"))

    # Spark ignores whitespace everywhere except inside the padding, so the fallback is rarely evaluated.
    decoded = F.coalesce(
        try_decode(encoded), try_decode(F.regexp_replace(encoded, r"\s", ""))
    )
    return F.make_valid_utf8(decoded.cast("string"))


def to_base64(text: Column) -> Column:
    """Encode text as padded base64 without line breaks."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"))


def is_json_object(text: Column) -> Column:
    """Return whether the text is a single complete JSON object. Never returns null."""
    return F.json_object_keys(text).isNotNull()


def compact_json(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object in the given order, omitting nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def sha256_digest(payload: Column) -> Column:
    """Return the payload's 32-byte SHA-256 digest, used as a fixed-size substitute in shuffles and state."""
    return F.unhex(F.sha2(payload, 256))


def normalize_email(email: Column) -> Column:
    """Trim surrounding spaces and lowercase the email. Accents are preserved."""
    return F.lower(F.trim(email))
