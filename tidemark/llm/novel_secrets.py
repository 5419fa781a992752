"""Secret scans: fixed patterns, plus strings that a primed compressor can't shorten.

Beside password-like assignments, access key ids and long hexadecimal runs, every
long token near a sensitive word is a candidate.  Zstandard is primed with a
dictionary of common identifiers and the text around the candidate; the bytes
that the candidate adds to the compressed context are its novelty.  Names, paths
and repeated placeholders add little; random credentials add about their length.
Strings without a digit have to add more, since long words are among them.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import drop_clashes

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SENSITIVE = re.compile(r"(?ai)passw|passphrase|secret|token|credential|private.?key|api.?key|access.?key|bearer|authorization|client.?id")
_CANDIDATE = re.compile(r"(?a)(?<![\w+/=-])[A-Za-z0-9+/_=-]{16,}")
#: A part of a file's path, such as com, Provider2 or site-packages.
_PATH_PART = re.compile(r"(?:[A-Z]?[a-z]{2,}|[A-Z]{2,}|[A-Za-z])?(?:[A-Z][a-z]{2,})*[0-9]{0,2}")

#: Identifiers and code that secrets stand among; what resembles them isn't novel.
IDENTIFIERS = """
import from return class public private static final void string integer boolean function const export default
config configuration settings environment development production username password passphrase secret token
credential credentials authorization authentication bearer access_key secret_key private_key public_key api_key
client_id client_secret session_id request response header content-type application/json application/xml text/html
https://www.example.com/index.html http://localhost:8080/ /usr/local/bin /etc/config /var/log/ /home/user/
getElementById addEventListener toString getInstance createConnection connectionString database_url
AbstractFactory SingletonProvider ServiceManager RequestHandler ResponseBuilder NullPointerException IllegalArgument
validateSignature refreshExpired encryptedStorage createdTimestamp updateRegistration customerRelationship
international organization responsibility administration communication understanding characteristic environmental
placeholder_value your_api_key_here your_secret_token_here change_me_please xxxxxxxxxxxxxxxx 0123456789abcdef
ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789
"""

#: Goes before short contexts, so that the compressor knows how common each letter is.
PROSE = (
    "Just five quick examples show how words from many languages join: zwölf große Boxkämpfer jagen, "
    "voix ambiguë d'un cœur, and people who know them give back every kind of job. "
)


class NoveltyScanner:
    """Finds (kind, start, end) spans of one text; offsets are code points."""

    def __init__(self, reach: int = 80, novelty: float = 0.7, letters_novelty: float = 0.85):
        self.reach, self.novelty, self.letters_novelty = reach, novelty, letters_novelty
        primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._zstd = zstandard.ZstdCompressor(level=12, dict_data=primed, write_content_size=False)

    def added_bytes(self, before: str, candidate: str, after: str) -> int:
        """Compressed bytes that ``candidate`` adds to the text around it."""
        size = lambda t: len(self._zstd.compress(t.encode("utf-8", "surrogatepass")))
        return size(before + "\n" + after + "\n" + candidate) - size(before + "\n" + after + "\n")

    def base_spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, kind number, end) of the fixed patterns, in text order."""
        spans = []
        if "=" in text or ":" in text:
            spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
        spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        return sorted(spans)

    def novel_spans(self, text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Incompressible tokens in sensitive places that no known span touches."""
        found, last = [], -1
        for word in _SENSITIVE.finditer(text):
            low, high = max(word.start() - self.reach, last, 0), word.end() + self.reach
            for m in _CANDIDATE.finditer(text, low, min(len(text), high)):
                end = m.end()
                while end < len(text) and (text[end].isascii() and text[end].isalnum() or text[end] in "+/_=-"):
                    end += 1  # the token may reach beyond the window
                start, token = m.start(), text[m.start() : end]
                if start < last or any(s < end and start < e for s, _, e in known):
                    continue
                last = end
                if "/" in token and all(map(_PATH_PART.fullmatch, re.split("[/_=-]", token))):
                    continue  # a path is several names, not one token
                before, after, measured, least = text[max(0, start - self.reach) : start], text[end : end + self.reach], token, self.novelty
                if not re.search("[0-9]", token):  # perhaps a long word, or a constant's name in capitals
                    before, measured, least = PROSE + before, token.lower() if token.isupper() else token, self.letters_novelty
                if self.added_bytes(before, measured, after) >= least * len(token):
                    found.append((start, 3, end))
        return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(text: Column, reach: int = 80, novelty: float = 0.7) -> Column:
    """Struct ``n_assign, n_access, n_hex, base_sha256, spans, masked`` of a text.

    ``spans`` lists ``kind:start:end`` by start; ``base_sha256`` digests those of
    the fixed patterns; ``masked`` is the text with every span replaced by
    ``[secret]`` (null if nothing was found).  A null text counts as empty.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, masked string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        scanner, rows = NoveltyScanner(reach, novelty), []
        for t in texts:
            t = t or ""
            base = scanner.base_spans(t)
            spans = sorted(base + scanner.novel_spans(t, base))
            parts, at = [], 0
            for start, _, end in spans:
                if end > at:
                    parts += [t[at:start], "[secret]"] if start >= at else []
                    at = end
            kinds = [kind for _, kind, _ in base]
            digest = hashlib.sha256(_joined(base).encode()).hexdigest()
            rows.append((*map(kinds.count, range(3)), digest, _joined(spans), "".join(parts) + t[at:] if spans else None))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "masked"])

    return scan(text)


def mask_secrets(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """``docs`` with every secret masked in ``text`` and ``n_chars`` kept in step.

    Rows without a finding, null texts included, stay as they are.
    """
    found = drop_clashes(docs, ["_found"]).withColumn("_found", find_secrets(F.col(text))["masked"])
    if n_chars in docs.columns:
        length = F.when(F.col("_found").isNotNull(), F.length("_found")).otherwise(F.col(n_chars))
        found = found.withColumn(n_chars, length.cast(docs.schema[n_chars].dataType))
    return found.withColumn(text, F.coalesce("_found", text)).drop("_found")
