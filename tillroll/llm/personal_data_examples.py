"""Labelled examples of disguised personal data and of its look-alikes.

All values are made up by rule.  ``#`` stands for a digit, ``~`` for a name or
a host.  Each format is filled in with several values and put after several
openings; every fourth value is held out to calibrate the threshold.
"""

from __future__ import annotations

from random import Random

VALUES = 16
_NAMES = ("anna", "j.miller", "info", "sales", "lee_wong", "petra", "office", "k.brown", "mail", "north", "river", "example")

# For each kind: openings before true formats, true formats, openings before look-alikes, look-alikes.
_FORMATS = {
    "email": (
        ("", "Mail: ", "contact ", "write to ", "it was sent by "),
        (
            *("~ (at) ~ (dot) org", "~[at]~[dot]com", "~ @ ~ . net", "~(at)~.de", "~{at}~{dot}~{dot}uk", "~ [at] ~.com"),
            *("~##[at]~.~.travel", "~#(at)~#(dot)info", "~## @ ~.museum", "~## (at) ~-~ (dot) systems"),
        ),
        ("", "price: ", "we bought "),
        ("# @ #.##", "## @ ##.##", "lunch @ ##.##", "### (at) #.#", "## [at] ##.###"),
    ),
    "ip": (
        ("", "server ", "login from ", "IP: ", "the host "),
        ("1#[.]#[.]1##[.]#", "1##[.]1#[.]#[.]1##", "1#(.)#(.)#(.)1#", "1##(dot)#(dot)1##(dot)#", "1## [dot] ## [dot] # [dot] #"),
        ("", "version ", "section ", "we counted "),
        ("# . # . # . #", "## . ## . ## . ##", "# . ## . # . ##"),
    ),
    "card": (
        ("", "card ", "visa: ", "paid with "),
        ("L####.####.####.####", "L####  ####  ####  ####", "L####/####/####/####", "L####_####_####_####", "L####.######.#####"),
        ("", "order ", "invoice no ", "card ", "we counted "),
        (
            *("N####.####.####.####", "N####/####/####/####", "N#### / #### / ####", "N#### ## ## ##"),
            *("20##.##.##", "20##-##-## ##", "20## 20## 20##"),
        ),
    ),
    "phone": (
        ("call ", "tel. ", "Phone: ", "mobile ", "fax no. "),
        ("0## ########", "(###) ###-####", "###-###-####", "###.###.####", "0#### ######", "0##-#######", "0##########"),
        ("", "order ", "invoice no. ", "on ", "ISBN ", "we counted "),
        (
            *("20##-##-##", "20##-##-## ##", "##.##.20##", "20## 20## 20##", "978-#-##-######-#"),
            *("########", "##########", "################", "#### #### #### ####"),
        ),
    ),
}


def _passes_luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + place % 2) for place, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _filled(shape: str, random: Random) -> str:
    """The format with digits and names; a leading L asks for a valid card number, N for an invalid one."""
    choices = {"#": "0123456789", "~": _NAMES}
    while True:
        text = "".join(random.choice(choices.get(c, [c])) for c in shape.lstrip("LN"))
        if shape[0] not in "LN" or _passes_luhn("".join(filter(str.isdigit, text))) == (shape[0] == "L"):
            return text


def labelled_examples(kind: str) -> list[tuple[int, int, str]]:
    """(held out, is personal data, text) for every format, opening and value of a kind."""
    random = Random(kind)
    openings, formats, other_openings, others = _FORMATS[kind]
    return [
        (int(number % 4 == 0), label, f"{opening}{_filled(shape, random)}, and so on")
        for label, before, shapes in ((1, openings, formats), (0, other_openings, others))
        for opening in before
        for shape in shapes
        for number in range(VALUES)
    ]
