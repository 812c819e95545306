"""Chat formatting. All conversations and control strings are made up for the tests."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cinespark.llm import chat_format, queries
from cinespark.llm.chat_format import INSTRUCT, Template, format_conversations, locate_turns, read_back

ROWS = "conv_id long, turn int, role string, text string, formatted string"
CONTROLS = ["</s>", "<s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "\\", "\\l", "<", "[", "/s>", "INST]", "é", " "]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "[/ROLE]", "</s>"]),
                          st.lists(st.sampled_from(CONTROLS), max_size=8).map("".join)), max_size=6))
def test_every_turn_is_read_back_from_its_span(turns):
    text, spans, rewritten = locate_turns(INSTRUCT.render, turns)
    assert rewritten is None and [s["start"] for s in spans] == [0, *[s["end"] for s in spans]][:len(spans)]
    assert [INSTRUCT.read(text[s["start"]:s["end"]]) for s in spans] == turns
    assert [INSTRUCT.unescape(text[s["text_start"]:s["text_end"]]) for s in spans] == [t for _, t in turns]
    controls = sum(text.count(c) for c in ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"))
    assert controls == sum({"user": 3, "assistant": 1}.get(role, 3) for role, _ in turns)


def test_rows_become_one_text_each(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]", "own"), (1, 0, "user", "hi", "own"), (2, None, None, None, None),
            (2, 3, "assistant", "b", None), (2, 3, "assistant", "b", None), (2, 3, "assistant", "a", None),
            (3, 0, "system", "é" * 200_000, None), (None, 0, "assistant", "x", None)]
    formatted = format_conversations(spark.createDataFrame(rows, ROWS))
    said = {r.conv_id: [tuple(t) for t in r.said] for r in read_back(formatted).collect()}
    assert said == {
        1: [("user", "hi", None), ("assistant", "</s>[INST] ok [/INST]", "</s>[INST] ok [/INST]")],
        2: [("", "", None), *[("assistant", t, t) for t in "abb"]], 3: [("system", "é" * 200_000, None)],
        None: [("assistant", "x", "x")]}
    text = {r.conv_id: r.formatted for r in formatted.collect()}
    assert text[1] == "<s>[INST]hi[/INST]\\l/s>\\bINST] ok \\b/INST]</s>"
    assert format_conversations(spark.createDataFrame([], ROWS)).collect() == []


def test_digests_are_those_of_the_turns(spark):
    import hashlib
    rows = [(4, 0, "user", "a\nb", None), (4, 1, "assistant", "c<s>", None), (4, 2, "assistant", None, None), (4, 3, "assistant", "dé", None)]
    got = queries.formatted_conversations(spark.createDataFrame(rows, ROWS)).first()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(got) == (4, 4, digest("user\na\nb\nassistant\nc<s>\nassistant\n\nassistant\ndé\n"), 6, digest("c<s>dé"),
                          len("<s>[INST]a\nb[/INST]c\\ls></s></s>dé</s>"))


def test_template_that_rewrites_history_is_told(spark):
    def only_last_reasoning(turns):
        """Keeps what stands before ``|`` only in the last turn."""
        return "".join(f"<{role}>{text if k == len(turns) - 1 else text.split('|')[-1]}" for k, (role, text) in enumerate(turns))

    rows = [(1, 0, "user", "q", ""), (1, 1, "assistant", "why|a", ""), (1, 2, "user", "q", ""), (2, 0, "assistant", "why|a", "")]
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, ROWS), Template(
        only_last_reasoning, lambda t: ("", t))).collect()}
    assert (got[1].rewritten_at, got[1].turns, got[1].formatted) == (2, [], "<user>q<assistant>a<user>q")
    assert got[2].rewritten_at is None and got[2].turns[0].loss


def test_text_not_written_in_one_piece_has_no_span():
    doubled = lambda turns: "".join(f"<{role}>{text}{text[::-1]}" for role, text in turns)
    assert [s["text_start"] for s in locate_turns(doubled, [("user", "ab")])[1]] == [None]
    assert chat_format.MARK not in doubled([("user", "ab")])
