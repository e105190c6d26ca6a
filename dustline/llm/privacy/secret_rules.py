"""Regex rules for secret detection."""

import hashlib
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, when

from dustline.llm.privacy.spans import matches


@dataclass(frozen=True)
class SecretRule:
    """Detects secrets of one ``kind``: matches of the Java regex ``pattern`` that also match ``accept``.

    The optional ``markers`` are a prefilter: texts with none of them are skipped, so every match must contain one.
    """

    kind: str
    pattern: str
    markers: tuple[str, ...] = ()
    accept: str = ""

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition, so that changing the rule invalidates its earlier findings."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def find(self, text: Column) -> Column:
        passes_prefilter = reduce(
            or_, map(text.contains, self.markers), lit(not self.markers)
        )
        accepted_matches = F.filter(
            matches(text, self.pattern), lambda match: match.value.rlike(self.accept)
        )
        return when(passes_prefilter, accepted_matches).otherwise(array())


# Assignments to credential names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?=[apst])(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[a-z0-9+/_.=-]++""",
        (":", "="),
        accept=r"""^[^:=]*+[:=] *+["']?+.{6}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}+", ("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{24,}+"),
)

# Credentials with a published format. A private key with no END line is matched to the end of its base64 body.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]{0,40}-----|(?:\s++[A-Za-z0-9+/=]{16,}+)++)",
        ("-----BEGIN ",),
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", ("eyJ",)
    ),
    SecretRule(
        "url_password", r"(?<=://)[^\s:/@]{1,128}+:[^\s/@]{3,256}+(?=@[\w\[])", ("://",)
    ),
    SecretRule(
        "bearer", r"(?<=[Bb]earer )(?=[\w.~+/-]*?[0-9])[\w.~+/-]{20,}+=*+", ("earer ",)
    ),
    SecretRule(
        "service_token",
        r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}+|[rs]k_live_[A-Za-z0-9]{16,}+|xox[abprs]-[A-Za-z0-9-]{10,}+|AIza[\w-]{35})",
        ("_", "xox", "AIza"),
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
