"""Tests for lexicon fitting and lift lookup. All texts and labels are synthetic."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.lexicon import fit_lexicons, top_lifts
from fitloom.llm.texts import Texts
from fitloom.runtime.bounded import create_local_df
from tests.llm.corpus import generate_text

WORDS = st.text("aé", min_size=1, max_size=9)
STEMS = st.text("aé", min_size=4, max_size=7).map("{}-".format)


def compute_strongest_lifts(texts, lexicon, top_k=3):
    return top_lifts(
        Texts.of(pa.array(texts, pa.string())).words(), lexicon, top_k
    ).tolist()


def reference_lift(word, lexicon):
    terms = [word, *[f"{word[:length]}-" for length in range(len(word) - 1, 0, -1)]]
    return next((lexicon[term] for term in terms if term in lexicon), 0.0)


@settings(deadline=None)
@given(
    st.lists(st.lists(WORDS, max_size=12), min_size=1),
    st.dictionaries(WORDS | STEMS, st.floats(0.1, 9)),
)
def test_top_lifts_match_per_word_lookup(texts, lexicon):
    lifts_per_text = [
        sorted(
            [reference_lift(word, lexicon) for word in set(words)] + [0.0] * 3,
            reverse=True,
        )
        for words in texts
    ]

    assert compute_strongest_lifts([" ".join(words) for words in texts], lexicon) == [
        lifts[:3] for lifts in lifts_per_text
    ]


def test_exact_match_overrides_stem_and_stem_matches_only_longer_words():
    lexicon = {"grüm-": 5.0, "grümly": 1.0}

    assert compute_strongest_lifts(
        ["Grümly grümish, grümish", "grüm", None, ""], lexicon, 2
    ) == [[5, 1], [0, 0], [0, 0], [0, 0]]


def test_learns_stem_from_word_forms_that_each_occur_once(spark):
    toxic_rows = [(f"{generate_text(n, 40)} grümble{n}x", 1) for n in range(20)]
    clean_rows = [(generate_text(n, 40), 0) for n in range(20, 200)]
    examples = create_local_df(
        spark,
        [*toxic_rows, *clean_rows, (None, None), ("", None)],
        "text string, toxic int",
    )
    lexicon = fit_lexicons(
        examples, {"toxic": [len(clean_rows), len(toxic_rows)]}, max_cues=100
    )["toxic"]
    (unseen_form_lift,), (clean_lift,) = compute_strongest_lifts(
        ["so grümblesome", generate_text(999, 400)], lexicon, 1
    )

    assert set(lexicon) == {"grüm-", "grümb-", "grümbl-", "grümble-"}
    assert unseen_form_lift > 4
    assert clean_lift == 0


def test_max_cues_keeps_terms_with_highest_support(spark):
    toxic_rows = [
        (f"{generate_text(n, 40)} ugh {'bah' * (n < 15)}", 1) for n in range(20)
    ]
    examples = create_local_df(
        spark,
        [*toxic_rows, *[(generate_text(n, 40), 0) for n in range(20, 200)]],
        "text string, toxic int",
    )
    lexicons = [
        fit_lexicons(examples, {"toxic": [180, 20]}, max_cues)["toxic"]
        for max_cues in (1, 100)
    ]

    assert list(map(set, lexicons)) == [{"ugh"}, {"ugh", "bah"}]
