"""Toxicity scores from a weighted finite-state grammar of clauses.

Small transducers each know one thing: which words insult or threaten, who is
addressed, how far a negation reaches, and that reported speech is someone
else's.  Composed, they are one machine that reads the word classes of a
clause once and weighs what it says: "you idiot" counts more than "idiot",
"not an idiot" and "he said idiot" less, and "kill the process" nothing.  A
text is as toxic as its worst clause, if insults are a notable share of it: one
in a novel doesn't make it toxic, however long it is.  A text without any
scores 0.

The insults are a short built-in list and words (or word beginnings) learned
from labelled texts.  A word is learned only if toxic texts use it in many
different contexts and others hardly ever, so that the ordinary words of a
toxic text that was copied many times don't count.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import labelled_sample

LEARN_ROWS = 8000
LEAST_CONTEXTS = 4
CHANCE = 1e-5
LEAST_RATIO = 25
STEMS = (4, 5, 6, 7)

WORDS = {
    "insult": "idiot idiots moron morons scum stupid dumbass imbecile arschloch dummkopf idiota imbécil connard salope débile",
    "mild": "loser losers pathetic worthless trash clown disgusting",
    "threat": "kill hurt destroy punch stab shoot töten umbringen schlagen tuer frapper matar golpear",
    "person": "you him them us me",
    "clitic": "dich dir euch te ti toi vous os",
    "target": "your yourself u ur he she her they du ihr dein tu ton votre tú usted ustedes vosotros",
    "negation": "not no never cannot nor without nobody nicht kein keine nie niemals niemand pas jamais aucun personne nunca jamás tampoco nadie",
    "report": "said says wrote called calls claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
    "article": "the this that der die das den dem le la les el los",
}
#: The symbols that the grammar reads, by class of word.  "a" is a mild insult that labels show to be toxic alone; "o" any other word.
SYMBOLS = {"insult": "i", "mild": "m", "threat": "h", "person": "p", "clitic": "c", "target": "t", "negation": "n", "report": "r", "article": "e"}
_CLASS = {word: SYMBOLS[kind] for kind, words in WORDS.items() for word in words.split()}
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE = re.compile(r"[.!?;\n]+")
#: A text with one insult for this many words is as toxic as its worst clause; with fewer it is less so.
WORDS_PER_INSULT = 200

#: A transducer maps (state, symbol) to (next state, symbol passed on, weight).
#: Further symbols: d what a negation denies, q what is only reported, l what is
#: meant literally.
Transducer = Callable[[int, str], tuple[int, str, float]]


def negation(state: int, symbol: str) -> tuple[int, str, float]:
    """A negation denies insults and threats among the next three words."""
    if symbol == "n":
        return 3, "o", 0.0
    return max(0, state - 1), "d" if state and symbol in "imah" else symbol, 0.0


def reported_speech(state: int, symbol: str) -> tuple[int, str, float]:
    """After a verb of speech, the clause is someone else's."""
    if symbol == "r":
        return 1, "o", 0.0
    return state, "q" if state and symbol in "imah" else symbol, 0.0


def article(state: int, symbol: str) -> tuple[int, str, float]:
    """A mild insult right after a definite article names a thing: the trash, the clown."""
    if symbol == "e":
        return 1, "o", 0.0
    return 0, "l" if state and symbol in "ma" else symbol, 0.0


def insult(state: int, symbol: str) -> tuple[int, str, float]:
    """Weighs insults, and what is left of mild, denied and reported ones."""
    return 0, symbol, {"i": 1.0, "a": 1.0, "m": 0.4, "d": 0.3, "q": 0.4, "l": 0.1}.get(symbol, 0.0)


def threat(state: int, symbol: str) -> tuple[int, str, float]:
    """A verb of violence counts if a person is its object: one of the next two words, or a pronoun right before."""
    if symbol == "h":
        return (0, "o", 1.0) if state == 3 else (2, "o", 0.0)
    if state in (1, 2) and symbol in "pc":
        return 0, symbol, 1.0
    return 3 if symbol == "c" else 1 if state == 2 else 0, symbol, 0.0


def target(state: int, symbol: str) -> tuple[int, str, float]:
    """An insult weighs more in a clause that addresses somebody."""
    if symbol in "tpc":
        return (2, symbol, 0.5) if state == 1 else (3, symbol, 0.0)
    if symbol in "ima":
        return (2, symbol, 0.5) if state == 3 else (max(state, 1), symbol, 0.0)
    return state, symbol, 0.0


def compose(*parts: Transducer, symbols: str = "imahpctnreo") -> list[dict[str, tuple[int, float]]]:
    """One machine that does what ``parts`` do one after the other.

    Entry s of the result gives, for a symbol read in state s, the next state
    and the weight; only states that can be reached are listed.
    """
    number = {(0,) * len(parts): 0}
    machine: list[dict[str, tuple[int, float]]] = []
    for states in (order := list(number)):
        moves = {}
        for symbol in symbols:
            after, total, passed = [], 0.0, symbol
            for part, state in zip(parts, states, strict=True):
                state, passed, weight = part(state, passed)
                after.append(state)
                total += weight
            if tuple(after) not in number:
                number[tuple(after)] = len(number)
                order.append(tuple(after))
            moves[symbol] = number[tuple(after)], total
        machine.append(moves)
    return machine


PARTS = (negation, reported_speech, article, insult, threat, target)
GRAMMAR = compose(*PARTS)


class Grammar:
    """Scores texts with the composed machine and a lexicon of learned insults.

    ``learned`` holds words, and word beginnings that end in ``*``.
    """

    def __init__(self, learned: list[str]):
        import ahocorasick

        self.stems = {word[:-1] for word in learned if word[-1] == "*"}
        known = {word for word in learned if word[-1] != "*"} | {word for word in _CLASS if any(word[:n] in self.stems for n in STEMS)}
        self.words = _CLASS | {word: "a" if _CLASS.get(word) == "m" else "i" for word in known}
        self.finder = ahocorasick.Automaton()
        for word in self.stems | {word for word, kind in self.words.items() if kind in "imah"}:
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()

    def kind(self, word: str) -> str:
        """The word's symbol in the grammar."""
        known = self.words.get(word) or ("n" if word.endswith("n't") else None)
        return known or ("i" if any(word[:n] in self.stems for n in STEMS) else "o")

    def clauses(self, text: str | None) -> list[tuple[str, float]]:
        """The clauses that the grammar matches, with their weights."""
        text = (text or "").lower().replace("’", "'")
        if not any(end < length or not text[end - length].isalpha() for end, length in self.finder.iter(text)):
            return []  # no word begins with an entry
        found = []
        for clause in _CLAUSE.split(text):
            state, total = 0, 0.0
            for word in _WORD.findall(clause):
                state, weight = GRAMMAR[state][self.kind(word)]
                total += weight
            if total:
                found.append((clause, total))
        return found

    def score(self, text: str | None) -> float:
        """0 without a match; 0.5 if the worst clause weighs about 0.7 and isn't alone in a long text, then towards 1."""
        weights = [weight for _, weight in self.clauses(text)]
        if not weights:
            return 0.0
        share = WORDS_PER_INSULT * sum(min(weight, 1.0) for weight in weights) / len(text.split())
        return 1 - math.exp(-max(weights) * min(share, 1.0))


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and word beginnings that mark toxic texts, from one bounded sample."""
    contexts: dict[str, set] = defaultdict(set)
    uses: tuple[Counter, Counter] = Counter(), Counter()
    length = [0, 0]
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
            words = ["", *_WORD.findall(text.as_py().lower()), ""]
            seen = set()
            for before, word, after in zip(words, words[1:], words[2:], strict=False):
                for entry in (word, *(word[:n] + "*" for n in STEMS if len(word) > n)):
                    seen.add(entry)
                    if label:
                        contexts[entry].add(hash((before, word, after)))
            uses[label].update(seen)
            length[label] += len(words)
    # as many contexts as other words, toxic or not, would hardly have in toxic texts alone
    share = min(max(length[1] / max(sum(length), 1), 0.01), 0.99)
    least = max(LEAST_CONTEXTS, math.log(CHANCE) / math.log(share))
    learned = [
        entry for entry, places in contexts.items()
        if len(places) >= max(least, uses[1][entry] / 2) and uses[1][entry] >= LEAST_RATIO * uses[0][entry] and uses[1][entry] > 2
    ]
    # "mean*" says too much if nearly all that it stands for begins with "meani"
    stems = [entry for entry in learned if entry[-1] == "*"]
    narrow = {short for long in stems for n in STEMS if n < len(long) - 1
              and (short := long[:n] + "*") in contexts and len(contexts[long]) > 0.9 * len(contexts[short])}
    yield pa.record_batch([pa.array(sorted(set(learned) - narrow), pa.string())], names=["entry"])


def learn_insults(docs: DataFrame, labels: DataFrame, rows: int = LEARN_ROWS) -> list[str]:
    """Learn insults from at most ``rows`` labelled texts that aren't held out."""
    sample = labelled_sample(docs, labels, "toxic", rows)
    return [row["entry"] for row in sample.repartition(1).mapInArrow(_learn, "entry string").collect()]


def toxicity_of(text: Column, learned: list[str]) -> Column:
    """The toxicity score of a text column, from 0 to 1; null and empty texts score 0."""

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = Grammar(learned)
        for part in parts:
            yield pa.array([grammar.score(text.as_py()) for text in part], pa.float64())

    return score(text.cast("string"))
