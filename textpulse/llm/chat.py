"""Recover the turns of chat transcripts and write them in one format.

A transcript is plain text whose speakers are marked in some way, or not at all. A hidden Markov model
reads it line by line: its states are the roles, each split into the first line of a turn and the
lines that follow, and it observes the speaker marker, the length of the line and question marks.
The Viterbi path gives every line its role, also where a marker is missing or names a person.
Only markers of the transcript's speakers are taken off. A message may hold lines that look like
markers ("Note: ...", "## Usage", "<div>"), and they stay text.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Words that mark a speaker.
SPEAKERS = {
    "system": "system", "context": "system",
    "user": "user", "human": "user", "question": "user", "q": "user", "instruction": "user", "prompt": "user", "customer": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "answer": "assistant", "a": "assistant", "response": "assistant", "agent": "assistant",
}
LONG_LINE = 300

# A name before a colon, or a decorated name such as "### Response" or "<|user|>" with or without one.
_MARKER = re.compile(r"\s*(?:([^\W\d_]+)\s*:|(#{2,}|\*\*|\[|<\|?)\s*([^\W\d_]+)\s*(?:\*\*|\]|\|?>)?\s*:?(?=\s|$)) ?")

# Marks of the canonical format, and the same inside a message, where a backslash sets them apart.
_MARK = re.compile(r"<(\\*\|(?:system|user|assistant|end)\|>)")
_TURN = re.compile(r"<\|(system|user|assistant)\|>\n(.*?)\n<\|end\|>\n", re.DOTALL)

# Chance of each marker kind (its own role, another role, an unknown name, none) on first and on later lines.
_FIRST, _LATER = np.log([0.80, 0.005, 0.095, 0.10]), np.log([0.002, 0.002, 0.016, 0.98])
# Chance of a long line and of a question mark by role.
_LONG, _ASKS = np.array([0.1, 0.1, 0.25]), np.array([0.05, 0.4, 0.15])
# From a role (rows) to the role of the next turn, and the chance that a line ends its turn.
_NEXT, _START, _ENDS = np.array([[0.002, 0.95, 0.048], [0.002, 0.028, 0.97], [0.002, 0.97, 0.028]]), np.array([0.3, 0.65, 0.05]), 0.4

_STEPS = np.full((6, 6), -np.inf)  # states: first lines of the three roles, then their later lines
for _role in range(3):
    _STEPS[[_role, _role + 3], :3] = np.log(_ENDS * _NEXT[_role])
    _STEPS[[_role, _role + 3], _role + 3] = np.log(1 - _ENDS)


def read_marker(line: str) -> tuple[tuple[str, str] | None, str]:
    """What looks like a speaker marker (its decoration and lower-case name, or None) and the text behind it."""
    found = _MARKER.match(line)
    if not found:
        return None, line
    name, rest = (found[1] or found[3]).lower(), line[found.end():]
    if name not in SPEAKERS and rest and not found[0].endswith(" "):  # as in "http://"
        return None, line
    return (found[2] or "", name), rest


def find_speakers(markers: list[tuple[str, str]]) -> dict[tuple[str, str], str]:
    """The markers that speakers of a transcript have, with their role ("name" for a person).

    Each role has the marker that comes first; in a transcript that opens with a recurring person it
    must recur too. Where user or assistant has none, names that recur and take turns with others
    are speakers.
    """
    seen, speakers = Counter(markers), {}
    persons = bool(markers) and markers[0][1] not in SPEAKERS and seen[markers[0]] > 1
    for marker in markers:
        role = SPEAKERS.get(marker[1])
        if role and role not in speakers.values() and seen[marker] > persons:
            speakers[marker] = role
    if not {"user", "assistant"} <= set(speakers.values()):
        taken = [m for m in markers if m in speakers or seen[m] > 1 and m[1] not in SPEAKERS]
        in_a_row = Counter(a for a, b in zip(taken, taken[1:], strict=False) if a == b)
        speakers |= {m: "name" for m in taken if m not in speakers and 3 * in_a_row[m] < seen[m]}
    return speakers


def _observed(marker: str | None, text: str) -> np.ndarray:
    kind = [3 if marker is None else 2 if marker == "name" else 0 if marker == role else 1 for role in ROLES]
    looks = np.log(np.where(len(text) >= LONG_LINE, _LONG, 1 - _LONG)) + np.log(np.where("?" in text, _ASKS, 1 - _ASKS))
    return np.concatenate([_FIRST[kind] + looks, _LATER[kind] + looks])


def parse_transcript(text: str | None) -> list[tuple[str, str]]:
    """(role, text) of every turn; blank lines around a turn's text only separate."""
    every = (text or "").split("\n")
    at = [k for k, line in enumerate(every) if line.strip()]
    if not at:
        return []
    read = [read_marker(every[k]) for k in at]
    speakers = find_speakers([marker for marker, _ in read if marker])
    lines = [(every[k], speakers[marker], rest) if marker in speakers else (every[k], None, every[k])
             for k, (marker, rest) in zip(at, read, strict=True)]
    score = np.concatenate([np.log(_START), np.full(3, -np.inf)]) + _observed(*lines[0][1:])
    back = np.zeros((len(lines), 6), np.int8)
    for k, (_, marker, rest) in enumerate(lines[1:], 1):
        paths = score[:, None] + _STEPS
        back[k] = paths.argmax(0)
        score = paths.max(0) + _observed(marker, rest)
    state, states = int(score.argmax()), []
    for k in range(len(lines) - 1, -1, -1):
        states.append(state)
        state = int(back[k, state])
    turns: list[tuple[str, list[str]]] = []
    for k, (state, (line, _, rest)) in enumerate(zip(reversed(states), lines, strict=True)):
        if state < 3:
            turns.append((ROLES[state], [rest] if rest.strip() else []))
        else:
            found = turns[-1][1]
            found += [*every[at[k - 1] + 1:at[k]], line] if found else [line]
    return [(role, "\n".join(found)) for role, found in turns]


def _set_apart(mark: re.Match) -> str:
    return "<\\" + mark[1]


def render(turns: list[tuple[str, str]]) -> str:
    """Turns in one canonical format. Marks of the format inside a message get a backslash: <\\|end|>."""
    return "".join(f"<|{role}|>\n{_MARK.sub(_set_apart, text)}\n<|end|>\n" for role, text in turns)


def read_rendered(chat: str) -> list[tuple[str, str]]:
    """The turns that ``render`` wrote."""
    return [(role, re.sub(r"<\\(\\*\|(?:system|user|assistant|end)\|>)", r"<\1", text)) for role, text in _TURN.findall(chat)]


def format_transcripts(transcripts: DataFrame) -> DataFrame:
    """``transcripts`` with roles (one per turn) and chat (the canonical text) made from the column text.

    Null and blank texts have no turns. Columns of these names are replaced.
    """
    @F.pandas_udf("roles array<string>, chat string")
    def parse(texts: pd.Series) -> pd.DataFrame:
        turns = [parse_transcript(t) for t in texts]
        return pd.DataFrame({"roles": [[role for role, _ in t] for t in turns], "chat": [render(t) for t in turns]})

    kept = [F.col("row")[c].alias(c) for c in transcripts.columns if c not in ("roles", "chat")]
    return transcripts.select(F.struct("*").alias("row"), parse("text").alias("parsed")).select(*kept, "parsed.roles", "parsed.chat")
