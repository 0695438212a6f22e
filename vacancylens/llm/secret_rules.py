"""Regex rules for secret detection."""

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds leftmost non-overlapping regex matches whose ``group`` has at least ``min_length`` characters.

    Character classes and case folding are ASCII-only. ``screen`` is a much faster prefilter in RE2 syntax, which must
    match every text that the rule matches. The default prefilter accepts all texts.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    screen: str = ""

    def __post_init__(self):
        if not 0 <= self.group <= re.compile(self.pattern, re.ASCII).groups:
            raise ValueError(f"The pattern for {self.kind} has no group {self.group}")

    @property
    def version(self) -> int:
        """A hash of all the rule's fields. Any edit changes the version, and reverting the edit restores it."""
        return int.from_bytes(
            hashlib.sha256(json.dumps(astuple(self)).encode()).digest()[:8], signed=True
        )

    def suspects(self, texts: pa.Array) -> np.ndarray:
        """Return the indexes of the texts that match the ``screen`` prefilter."""
        return np.flatnonzero(pc.match_substring_regex(texts, self.screen))

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


# Assignments to credential-like names, AWS access key ids, and long hexadecimal strings.
CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
        screen=r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=]""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", screen="AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}", screen="[0-9a-f]{24}"),
)

# The published formats of other common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN ([A-Z ]*PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!----))*+-----END \1-----",
        screen="PRIVATE KEY",
    ),
    SecretRule(
        "github_token",
        r"g(?:h[opsur]_[A-Za-z0-9]{36,}|ithub_pat_\w{50,})",
        screen="gh[opsur]_|github_pat_",
    ),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}", screen="xox[abprs]-"),
    SecretRule("google_api_key", r"AIza[\w-]{35}", screen="AIza"),
    SecretRule("stripe_key", r"sk_live_[A-Za-z0-9]{24,}", screen="sk_live_"),
    SecretRule(
        "web_token",
        r"eyJ(?<![\w-]eyJ)[\w-]{10,}+\.eyJ[\w-]{10,}+\.[\w-]{16,}",
        screen=r"\.eyJ",
    ),
    SecretRule(
        "url_password", r"(?<=://)[^\s:/@]++:[^\s/@$<{]++(?=@\w)", screen="://[^/@]+@"
    ),
)

DEFAULT_RULES = CORE_RULES + FORMAT_RULES
