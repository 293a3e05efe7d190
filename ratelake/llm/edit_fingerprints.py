"""Fingerprints of texts that follow their edit distance, by order MinHash.

A text is a row of tokens, and its k-mers are two tokens in a row. Equal k-mers are
told apart by numbering their occurrences. Each of `SLOTS` slots picks the two
smallest k-mers under its own hash, puts them in the order of the text and hashes
them together. Two texts are alike by the share of slots that agree: that takes the
same k-mers, as often, in the same order, so moved parts count as edits as well.

A k-mer is not hashed anew for every slot. It visits the slots in rounds, one slot a
round and each slot once, and a slot prefers k-mers of earlier rounds. A text gets as
many rounds as its slots need to hold about `SLOT_ROOM` k-mers each, so a long text
takes one round and the work for any text is proportional to its length. As later
rounds only fill gaps, texts of any two lengths can be compared.

Tokens are runs of characters other than ASCII white space; longer runs are cut every
`TOKEN_CHARS` characters. Everything is a Spark expression over one row, without
Python and without a shuffle. Equal texts have equal fingerprints. Null and blank
texts have no tokens; they are like each other and unlike all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_CHARS = 16
TOKEN = rf"\S{{1,{TOKEN_CHARS}}}+"
SLOT_BITS = 6
SLOTS = 1 << SLOT_BITS
SLOT_ROOM = 5

# A visit is one number: slot, round, the k-mer's hash and its place in the text, from
# the highest bits down. Sorted visits list each slot's k-mers in order of preference,
# and one sort of plain numbers does it.
PLACE_BITS = 28
PLACE = (1 << PLACE_BITS) - 1
SLOT_SHIFT = 63 - SLOT_BITS
ROUND_SHIFT = SLOT_SHIFT - SLOT_BITS
HASH_AND_PLACE = (1 << ROUND_SHIFT) - 1
FIRST_ROUND = ((SLOTS - 1) << SLOT_SHIFT) | HASH_AND_PLACE


def first_visit(hashed: Column, place: Column) -> Column:
    """A k-mer's visit in the first round, made from its hash."""
    return hashed.bitwiseAND(F.lit(FIRST_ROUND & ~PLACE)).bitwiseOR(place)


def later_visit(visit: Column, turn: Column) -> Column:
    """A k-mer's visit in a later round. An odd step leads through all slots."""
    step = F.shiftright(visit, PLACE_BITS).bitwiseAND(F.lit(SLOTS - 1)).bitwiseOR(F.lit(1))
    slot = (F.shiftright(visit, SLOT_SHIFT) + turn * step) % SLOTS
    in_round = F.shiftleft(slot * SLOTS + turn, ROUND_SHIFT)
    return visit.bitwiseAND(F.lit(HASH_AND_PLACE)).bitwiseOR(in_round)


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column `text` as column `name`, one small number per slot.

    The steps are separate projections so that each array is computed once.
    """
    whole = F.coalesce(text, F.lit(""))
    rows = rows.withColumn("_tokens", F.regexp_extract_all(whole, F.lit(TOKEN), F.lit(0)))
    rows = rows.withColumn("_hashes", F.transform("_tokens", lambda t: F.xxhash64(t)))
    # The last k-mer is the last token alone, so a single token counts too.
    later = F.slice("_hashes", F.lit(2), F.size("_hashes"))
    rows = rows.withColumn("_kmers", F.zip_with("_hashes", later, lambda a, b: F.xxhash64(a, b)))
    rows = rows.withColumn("_sorted", F.sort_array(F.transform("_kmers", first_visit)))

    # Equal k-mers stand side by side now. Second and later occurrences, mostly few, get
    # a hash of their own from the k-mer's and their number.
    kmer = lambda visit: F.shiftright(visit, PLACE_BITS)
    again = lambda array: lambda x, i: kmer(F.get(array, i - 1)).eqNullSafe(kmer(x))
    rows = rows.withColumn("_repeats", F.filter("_sorted", again("_sorted")))
    run_start = lambda x, i: F.when(~again("_repeats")(x, i), i)
    rows = rows.withColumn("_runs", F.array_compact(F.transform("_repeats", run_start)))

    def numbered(start: Column, next_start: Column) -> Column:
        own = lambda i: F.coalesce(F.get("_repeats", i), F.lit(0).cast("long"))
        return F.transform(
            F.sequence(start, F.coalesce(next_start, F.size("_repeats")) - 1),
            lambda i: first_visit(F.xxhash64(kmer(own(i)), i - start), own(i).bitwiseAND(F.lit(PLACE))),
        )

    next_runs = F.slice("_runs", F.lit(2), F.size("_runs"))
    once = F.filter("_sorted", lambda x, i: ~again("_sorted")(x, i))
    rows = rows.withColumn(
        "_numbered",
        F.when(F.size("_repeats") == 0, F.col("_sorted")).otherwise(
            F.concat(once, F.flatten(F.zip_with("_runs", next_runs, numbered)))
        ),
    )

    # Two fillers per slot sort behind all k-mers; their place lies outside any text.
    fillers = F.lit([(slot << SLOT_SHIFT) + (1 << SLOT_SHIFT) - 1 for slot in range(SLOTS) for _ in "12"])
    rounds = F.least(F.lit(SLOTS), F.ceil(F.lit(SLOTS * SLOT_ROOM) / F.greatest(F.size("_numbered"), F.lit(1))))
    later_visits = F.transform(
        F.sequence(F.lit(1).cast("long"), rounds.cast("long") - 1),
        lambda turn: F.transform("_numbered", lambda visit: later_visit(visit, turn)),
    )
    visits = F.when(rounds > 1, F.concat("_numbered", F.flatten(later_visits), fillers)).otherwise(
        F.concat("_numbered", fillers)
    )
    rows = rows.withColumn("_visits", F.sort_array(visits))
    slot_of = lambda visit: F.shiftright(visit, SLOT_SHIFT)
    first_two = lambda v, i: ~slot_of(F.get("_visits", i - 2)).eqNullSafe(slot_of(v))
    rows = rows.withColumn("_picked", F.filter("_visits", first_two))

    def in_text_order(slot: Column) -> Column:
        places = [F.get("_picked", 2 * slot + i).bitwiseAND(F.lit(PLACE)).cast("int") for i in (0, 1)]
        both = F.xxhash64(F.get("_kmers", F.least(*places)), F.get("_kmers", F.greatest(*places)))
        return F.shiftright(both, 48).cast("smallint")

    return rows.withColumn(name, F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), in_text_order)).drop(
        "_tokens", "_hashes", "_kmers", "_sorted", "_repeats", "_runs", "_numbered", "_visits", "_picked"
    )


def likeness(one: str, other: str) -> Column:
    """The share of slots in which two fingerprints agree, from 0 to 1."""
    agree = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)
    return F.size(agree) / F.lit(float(SLOTS))


def as_hex(fingerprint: str) -> Column:
    """A fingerprint as text, four hexadecimal digits per slot."""
    digits = lambda x: F.lpad(F.lower(F.hex(x.cast("int").bitwiseAND(F.lit(0xFFFF)))), 4, "0")
    return F.array_join(F.transform(fingerprint, digits), "")
