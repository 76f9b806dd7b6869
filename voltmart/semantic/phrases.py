"""Vocabulary and regex patterns for parsing lowercased chat questions.

Before the patterns are applied, each matched name is replaced by a token ``N<attribute>_<number>``.
"""

import re

from voltmart.semantic.model import MODEL
from voltmart.semantic.names import DISTRICT, NAMED_COLUMNS

# Attributes that a question can group and filter by.
ATTRIBUTES = (*NAMED_COLUMNS, "state", "model_year")

# The measure and default grouping column for each topic.
RANKING_TOPIC = "top_counties"
ANALYSES = {
    "growth": ("registrations", "model_year"),
    RANKING_TOPIC: ("registrations", "county"),
    "type_split": ("registrations", "ev_type"),
    "make_share": ("registrations", "make"),
    "eligibility": ("registrations", "cafv_eligibility"),
    "range": ("avg_range", "model_year"),
}

# Substrings used to filter on EV type, mapped to their aliases.
TYPE_NAMES = {
    "BEV": [
        "bev",
        "bevs",
        "battery only",
        "battery electric",
        "pure battery",
        "fully electric",
    ],
    "PHEV": ["phev", "phevs", "hybrid", "hybrids", "plug in hybrid", "plug in hybrids"],
    "FCEV": ["fcev", "fcevs", "fuel cell", "fuel cells"],
}
# Context cues that identify a name. Names made up only of common words do not match without one.
NAME_CUES = {
    "county": ["%s county", "county of %s"],
    "city": ["city of %s", "town of %s"],
    "make": ["brand %s"],
    "model": ["model %s"],
    "state": ["in %s", "state of %s"],
}

SINGULAR_TERMS = {
    term.replace("_", " "): name
    for name in ATTRIBUTES
    for term in (name, *MODEL.attribute(name).synonyms)
} | {
    "district": DISTRICT,
    "tract": "census_tract",
    "type": "ev_type",
    "incentive status": "cafv_eligibility",
}
PLURAL_TERMS = {
    re.sub("y$", "ie", term) + "s": name for term, name in SINGULAR_TERMS.items()
}
TERMS = SINGULAR_TERMS | PLURAL_TERMS

_UP_TO_TWENTY = """one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty""".split()
NUMBERS = {word: number for number, word in enumerate(_UP_TO_TWENTY, 1)} | {
    "thirty": 30,
    "forty": 40,
    "fifty": 50,
}


def _regex_alternation(phrases) -> str:
    return "(?:" + "|".join(sorted(phrases, key=len, reverse=True)) + r")\b"


NAME = r"N([0-9]+)_([0-9]+)"
_NAME = r"N[0-9]+_[0-9]+\b"
_TERM = _regex_alternation(TERMS)
_PLURAL = _regex_alternation(PLURAL_TERMS)
_YEAR = r"(?:19|20)[0-9]{2}\b"
_NUMBER = rf"(?:(?!{_YEAR})[0-9]{{1,9}}\b|{_regex_alternation(NUMBERS)})"
_LOW = "fewest|least|lowest|smallest|bottom|worst|weakest|shortest|rarest"
_HIGH = "top|most|highest|biggest|largest|leading|best|strongest|longest"
_HOME = "(?:washington|wa)(?: state)?"
_TREND = r"(?:from )?(?:one )?(?:model )?year (?:to|over|on|after|by) (?:the next|year)|year before|previous year"

# "And now" starts a new topic, so unlike a plain "and" it does not inherit earlier filters.
FOLLOW_UP_PATTERN = r"^(?:and(?! now)|also|same|only|just|what about|how about)\b|\b(?:its|their|them|these|those)\b"
PRICE_PATTERN = r"\b(?:prices?|costs?|msrp|expensive|cheap(?:er|est)?)\b"
# Keywords that override the router's predicted topic; the first match takes precedence.
TOPIC_PATTERNS = {
    "range": r"\b(?:ranges?|miles)\b",
    "growth": rf"\b(?:gr[eo]w(?:th|ing|n)?|trend|{_TREND})\b",
    "eligibility": r"\b(?:eligible|ineligible|qualif(?:y|ies|ying))\b",
}
VERSUS_OTHERS_PATTERN = (
    r"\b(?:against|versus|vs|compared? (?:to|with)) (?:the |all )?(?:others?|rest)\b"
)
SHARE_PATTERN = r"\bshares?\b"
# Phrases that look like qualifiers but do not add a filter.
IDIOM_PATTERN = rf"\b(?:{_TREND}|over (?:time|the years)|so far|quick one|or not|(?:model )?years?(?= {_YEAR}))\b"
SCOPE_PATTERNS = {
    "all": r"\b(?:(?:all|any|every) states?|nationwide|(?:including|with|and) out of state)\b",
    "away": rf"\b(?:other states|(?:out of|outside(?: of)?|not in|non|excluding|except) (?:(?:the )?state|{_HOME}))\b",
    "home": rf"\b(?:in state|statewide|{_HOME})\b",
}

# Model year bounds. Each pattern captures a year and maps to the offset that makes the bound inclusive.
START_YEAR_PATTERNS = {
    rf"\bbetween ({_YEAR})(?= and {_YEAR})": 0,
    rf"\b(?:since|from|starting(?: in)?) ({_YEAR})(?: on(?:wards?)?\b)?": 0,
    rf"\b({_YEAR}) (?:(?:or|and) (?:later|newer|after)|onwards?)\b(?! than| {_YEAR})": 0,
    rf"\b({_YEAR})(?= (?:to|through|until) {_YEAR})": 0,
    rf"\b(?:after|(?:newer|later) than) ({_YEAR})": 1,
}
# Applied after START_YEAR_PATTERNS, whose matches have been replaced by the placeholder FIRST.
END_YEAR_PATTERNS = {
    rf"\b(?:FIRST (?:to|and)|until|through|up to) ({_YEAR})": 0,
    rf"\b({_YEAR}) (?:or|and) (?:earlier|older|before)\b(?! than| {_YEAR})": 0,
    rf"\b(?:before|prior to|(?:older|earlier) than) ({_YEAR})": -1,
}
SINGLE_YEAR_PATTERN = rf"\b({_YEAR})"

_EXCLUSION = r"\b(?:excluding|exclude|except|without|outside|besides|apart from|other than|all but|not|non)"
_NAME_CONTINUATION = (
    rf"(?: {_TERM})?(?: (?:and|or|nor)(?: in| the)? {_NAME}| N\1_[0-9]+\b)"
)
EXCLUDED_NAMES_PATTERN = rf"{_EXCLUSION}(?: (?:for|of|in|from|the|an?|counting|including))* N([0-9]+)_[0-9]+(?:{_NAME_CONTINUATION})*"
COMPARISON_PATTERN = rf"(?:compare |(?={_NAME}(?: {_TERM})? (?:vs|versus|against|compared)\b))N([0-9]+)_[0-9]+(?= [a-z ]+ N\1_)"

TOP_N_PATTERN = rf"\b(?:{_LOW}|{_HIGH}|first) ({_NUMBER})|\b(?!one )({_NUMBER})(?= (?:{_LOW}|{_HIGH}|{_PLURAL}))"
ASCENDING_PATTERN = rf"\b(?<!at )(?:{_LOW})\b"
TERM = rf"\b{_TERM}"
GROUP_BY_PATTERN = rf"\b(?:by|per|each|every|across)(?: the| all)? {_TERM}(?:(?: and| then)?(?: by| per)? {_TERM})*|\bwhere\b"
RANKING_PATTERN = rf"\b(?:(?:which|what|{_LOW}|{_HIGH})(?: is| the| popular| common)* |(?={_PLURAL}))({_TERM})"

# A match left after all other patterns have been consumed means the question has an unsupported qualifier.
UNUSED_QUALIFIER_PATTERN = (
    r"\b(not|no|non|never|neither|except|exclud\w+|without|outside|besides|before|after|since|until|between|than"
    r"|under|over|above|below|at (?:least|most)|(?:last|this|next|past|current)(?: \w+)? (?:year|month|decade)s?"
    rf"|recent(?:ly)?|latest|newest|oldest|median|maximum|minimum|distinct|unique|{'|'.join(list(NUMBERS)[1:])})\b"
)
# A word in one of these positions is treated as a name, so it must be recognised.
NAME_CANDIDATE_PATTERNS = (
    r"\b(?:in|for|of|from|near|around|among|about|by|per|with|only|just)(?: the| an?| all)? (?=(\p{Ll}{2,})\b)",
    rf"{_NAME} (?:and|or|vs|versus) (?=(\p{{Ll}}+)\b)",
    rf"(?<!\S)(\p{{Ll}}+)(?= (?:county\b|(?:and|or|vs|versus) {_NAME}))",
)

# Words that only express filters. A question with just these, names and pattern matches has no topic of its own.
FILTER_WORDS = (
    (
        "a about all also an and any but county for from how in instead just now of only or please same that the then to"
        f" what which with {_LOW} {_HIGH}"
    )
    .replace("|", " ")
    .split()
)
# Words that request a simple count.
COUNTING_WORDS = """are car cars common count do does electric ev evs give has have is list live many me number popular
    rank registered registrations see serve serves show there total vehicle vehicles""".split()
_OTHER_WORDS = """adoption against ahead among at average battery be beat break breakdown by cafv can change
    charge clean compare compared did down each eligible every far fast fastest fuel get go grew grow growing
    grown growth hello hi hold holds i incentive incentives ins it its line market mean miles mix much my on one
    other others our per percent percentage plug qualify range register report researched rest rising share
    split status still tax terms thanks their them these they this those trend typical us versus vs was we were
    where yearly you""".split()
COMMON_WORDS = sorted(
    {*FILTER_WORDS, *COUNTING_WORDS, *_OTHER_WORDS, *NUMBERS, *" ".join(TERMS).split()}
)
