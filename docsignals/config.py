"""Fixed vocabularies shared by the operators."""

from __future__ import annotations

from html.entities import name2codepoint

# The annotation rubric: each category with its fields, in rubric order
# (4 topics x 4 fields, the policy layer's 2 fields and the disagreement level: 19 pairs).
TOPIC_CATEGORIES = ("Inflation", "Labor", "Growth", "Financial_Stability")
TOPIC_FIELDS = ("Mention", "Importance", "Current_Condition", "Outlook")
RUBRIC = (
    ("Inflation", TOPIC_FIELDS),
    ("Labor", TOPIC_FIELDS),
    ("Growth", TOPIC_FIELDS),
    ("Financial_Stability", TOPIC_FIELDS),
    ("Policy_Layer", ("Hawkish_Dovish_Stance", "Forward_Guidance")),
    ("Policy_Disagreement", ("Policy_Disagreement",)),
)
CATEGORIES = tuple(c for c, _ in RUBRIC)

# Prompt keys and the categories their replies carry.
MACRO_PROMPT = "macro_sentiment"
POLICY_PROMPT = "policy_layer"
DISAGREEMENT_PROMPT = "policy_disagreement"

# Fields whose values are numeric scores (every field but Importance).
NUMERIC_FIELDS = (
    "Mention",
    "Current_Condition",
    "Outlook",
    "Hawkish_Dovish_Stance",
    "Forward_Guidance",
    "Policy_Disagreement",
)

# Directional fields, scored from -2 to 2, that make up the signal series.
DIRECTIONAL_FIELDS = ("Current_Condition", "Outlook", "Hawkish_Dovish_Stance", "Forward_Guidance")

# Allowed value texts per field; None marks fields that may be null.
FIELD_DOMAINS = {
    "Mention": (("0", "1"), False),
    "Importance": (("Major", "Minor"), True),
    "Current_Condition": (("-2", "-1", "0", "1", "2"), True),
    "Outlook": (("-2", "-1", "0", "1", "2"), True),
    "Hawkish_Dovish_Stance": (("-2", "-1", "0", "1", "2"), True),
    "Forward_Guidance": (("-2", "-1", "0", "1", "2"), True),
    "Policy_Disagreement": (("0", "1", "2"), False),
}

DEFAULT_MODELS = ("alpha", "beta")
JUSTIFICATION_KEY = "Short_Justification"

# Characters for which Python's str.isspace() holds: the white space that
# document and reply trimming removes.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Subtrees dropped from HTML pages with their content, and tags that break lines.
HTML_NOISE_TAGS = ("script", "style", "nav", "header", "footer", "aside", "noscript")
HTML_RAW_TAGS = ("script", "style", "noscript")  # of these, whose content is not read as markup
HTML_BLOCK_TAGS = ("p", "div", "br", "h1", "h2", "h3", "h4", "li")

# Named character references decoded in page text (name -> character).
HTML_ENTITIES = {"apos": "'"} | {name: chr(code) for name, code in name2codepoint.items()}

# Numbers 128 to 159 in references mean the characters of Windows-1252.
WINDOWS_1252 = {n: ord(c) for n in range(128, 160) if (c := bytes([n]).decode("cp1252", "ignore"))}

# Request settings: output cap by model family, and sampling temperature.
LARGE_OUTPUT_MARKER = "qwen"
LARGE_MAX_TOKENS = 8000
DEFAULT_MAX_TOKENS = 1000
TEMPERATURE = 0.0

# Minutes changed format at this meeting date.
MINUTES_FORMAT_CHANGE = "2009-01-28"

# Upper bounds on configuration tables before they are broadcast: rows, and bytes of
# their values (text and binary by length, other values at eight bytes each).
MAX_CONFIG_ROWS = 10_000
MAX_CONFIG_BYTES = 32 * 1024 * 1024
