"""Recover who speaks in a chat transcript and render it as canonical turns.

A hidden Markov model runs over the lines of a transcript.  Its states say
whether a line starts or continues a turn, and of which role.  It reads five
things of a line: whether it begins with a marker ("Q:", "[user]", a name and a
colon) and with which, whether a blank line precedes it, whether it asks a question,
and its length.  Probabilities are counted
on transcripts with known roles, in Spark; the most likely path (Viterbi) then
gives the roles, also where markers are missing or unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import dropwhile
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A speaker marker: an optional bracket or hash, one to three words, and a closing sign.
MARKER = r"^\s*(?:#{1,4}\s*|\*\*|<\|?|\[|\()?([\p{L}][\p{L}0-9_.]{0,19}(?: [\p{L}][\p{L}0-9_.]{0,19}){0,2})\s*(?::\*\*|\*\*:|\|?>|\]:?|\):?|:)(?:\s|$)"
_MARKER = re.compile(MARKER.replace(r"[\p{L}0-9_.]", r"[\w.]").replace(r"[\p{L}]", r"[^\W\d_]"))
LENGTHS = (40, 200, 600)
FEATURES = ("marked", "marker", "gap", "asks", "size")
#: The only state where no role is known: all lines form one turn.
UNKNOWN = "unknown|false"
TURN = "<|im_start|>{role}\n{text}<|im_end|>"


def marker_of(line: Column) -> Column:
    """The lower-case speaker marker of a line, or an empty text."""
    return F.lower(F.regexp_extract(line, MARKER, 1))


def length_class(size: Column) -> Column:
    return sum(((size > limit).cast("int") for limit in LENGTHS), F.lit(0))


@dataclass
class SpeakerModel:
    """Log-probabilities: of the first state, of one state after another, and of each observation by state."""

    states: list[tuple[str, bool]]
    first: dict[int, float]
    follow: list[list[float]]
    seen: dict[tuple[str, int, str], float]
    unseen: dict[tuple[str, int], float]

    def emission(self, state: int, marker: str, gap: bool, line: str) -> float:
        values = (str(marker != "").lower(), marker, str(gap).lower(), str(line.rstrip().endswith("?")).lower(),
                  str(sum(len(line) > limit for limit in LENGTHS)))
        return sum(self.seen.get((kind, state, value), self.unseen[kind, state]) for kind, value in zip(FEATURES, values))

    def path(self, lines: list[str], gaps: list[bool]) -> list[tuple[str, bool, str]]:
        """The most likely (role, starts a turn, text without its marker) for every line."""
        best, back, texts = [], [], []
        for place, line in enumerate(lines):
            found = _MARKER.match(line)
            marker = found[1].lower() if found else ""
            emitted = [self.emission(s, marker, gaps[place], line) for s in range(len(self.states))]
            if place == 0:
                best = [self.first[s] + emitted[s] for s in range(len(self.states))]
            else:
                sources = [max(range(len(best)), key=lambda r, s=s: best[r] + self.follow[r][s])
                           for s in range(len(self.states))]
                best = [best[r] + self.follow[r][s] + emitted[s] for s, r in enumerate(sources)]
                back.append(sources)
            texts.append(line[found.end():] if found else line)
        state = max(range(len(best)), key=best.__getitem__)
        path = [state]
        for sources in reversed(back):
            state = sources[state]
            path.append(state)
        return [(*self.states[s], text if self.states[s][1] else line)
                for s, text, line in zip(reversed(path), texts, lines)]

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """The transcript's turns as (role, text); texts keep their lines, without markers and blank lines around."""
        every = transcript.split("\n")
        kept = [k for k, line in enumerate(every) if line.strip()]
        lines, gaps = [every[k] for k in kept], [k > 0 and not every[k - 1].strip() for k in kept]
        turns: list[tuple[str, list[str]]] = []
        last = -1
        for k, (role, starts, text) in zip(kept, self.path(lines, gaps) if lines else []):
            if starts or not turns or turns[-1][0] != role:
                turns.append((role, []))
            else:
                turns[-1][1].extend(every[last + 1:k])
            turns[-1][1].append(text)
            last = k
        return [(role, "\n".join(dropwhile(lambda t: not t.strip(), texts))) for role, texts in turns]


def fit_speaker_model(lines: DataFrame) -> SpeakerModel:
    """Count the model on lines with known roles: columns conv_id, line_no, line, role, starts and gap.

    The model keeps every marker of these lines, so give it a sample of bounded size.
    """
    state = F.concat_ws("|", "role", F.col("starts").cast("string"))
    marker = marker_of(F.col("line"))
    rows = lines.select("conv_id", "line_no", state.alias("state"), (marker != "").cast("string").alias("marked"), marker.alias("marker"),
                        F.col("gap").cast("string").alias("gap"), F.rtrim("line").endswith("?").cast("string").alias("asks"),
                        length_class(F.length("line")).cast("string").alias("size"))
    observed = rows.select("state", F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value"))
                                                        for k in FEATURES])).alias("o"))
    counts = observed.groupBy("state", "o.kind", "o.value").count().collect()
    before = rows.select("conv_id", (F.col("line_no") + 1).alias("line_no"), F.col("state").alias("before"))
    pairs = rows.join(before, ["conv_id", "line_no"], "left").groupBy("before", "state").count().collect()
    names = sorted({r["state"] for r in counts}) or [UNKNOWN]
    number = {name: k for k, name in enumerate(names)}
    follow = [[log(0.01)] * len(names) for _ in names]
    first = {k: log(0.01) for k in range(len(names))}
    totals = {b: sum(r["count"] for r in pairs if r["before"] == b) for b in [None, *names]}
    for r in pairs:
        share = log((r["count"] + 0.1) / (totals[r["before"]] + 0.1 * len(names)))
        if r["before"] is None:
            first[number[r["state"]]] = share
        else:
            follow[number[r["before"]]][number[r["state"]]] = share
    seen, unseen = {}, {}
    for kind in FEATURES:
        for name in names:
            own = {r["value"]: r["count"] for r in counts if (r["state"], r["kind"]) == (name, kind)}
            total = sum(own.values()) + 0.1 * (len(own) + 1)
            unseen[kind, number[name]] = log(0.1 / total)
            seen.update({(kind, number[name], value): log((n + 0.1) / total) for value, n in own.items()})
    return SpeakerModel([(n.rpartition("|")[0], n.endswith("true")) for n in names], first, follow, seen, unseen)


def render(turns: list[tuple[str, str]]) -> str:
    """Turns in canonical form; marks of that form inside a text are broken up."""
    return "\n".join(TURN.format(role=role, text=text.replace("<|", "< |")) for role, text in turns)


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Per row of ``transcripts`` (conv_id, transcript): conv_id, n_turns, roles and chat, the rendered turns.

    Null, empty and blank transcripts give no turns and an empty chat.  Repeated
    rows give equal results; an empty table gives an empty result.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parsed = [model.turns(text or "") for text in batch["transcript"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "n_turns": [len(t) for t in parsed],
                                "roles": [[role for role, _ in t] for t in parsed],
                                "chat": [render(t) for t in parsed]})

    rows = transcripts.select("conv_id", "transcript")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"conv_id {kind}, n_turns int, roles array<string>, chat string")
