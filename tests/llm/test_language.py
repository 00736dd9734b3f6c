"""Which texts have a language at all."""

from quarry.llm.language import has_letters


def test_only_letters_count():
    assert not any(map(has_letters, [None, "", "12", "½ ² ١٢ _ !", "Ⅷ"]))
    assert all(map(has_letters, ["½ a", "漢", "é", "1ª"]))
