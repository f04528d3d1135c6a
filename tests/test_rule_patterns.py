import pytest

from mentionflow.operators.matching import edge_sensitive
from mentionflow.operators.rules import required_literals


@pytest.mark.parametrize("pattern", [r"\x76ape", r"(?<b>juul)\k<b>", r"\pLape", r"\u0076ape"])
def test_escapes_with_arguments_give_no_required_text(pattern):
    assert required_literals(pattern) is None


def test_plain_text_is_still_required():
    assert required_literals(r"\bvape\s?pen") == ("vape",)


def test_negated_classes_are_no_anchors():
    assert not edge_sensitive("vape[^s]") and not edge_sensitive(r"[$]5 vape")
    assert edge_sensitive("^vape") and edge_sensitive(r"\[^vape") and edge_sensitive("vape$")
