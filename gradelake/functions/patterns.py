"""Regular expressions of the transcript layout, in Java regex syntax.

``(?U)`` makes ``\\s``, ``\\w`` and ``\\b`` Unicode-aware, so a no-break space
inside a header still counts as white space.  ``\\A`` and ``\\z`` anchor at the
very start and end of a value.
"""

from typing import NamedTuple

# Student header: "NRP / Nama : <10-digit id> / <name to the end of the line>".
HEADER = r"(?U)NRP\s*/\s*Nama\s*[:\s]*([0-9]{10})\s*/\s*([^\n]+)"
# Text that ends a student name when the header runs on into the credit total.
NAME_END = r"(?U)\bSKS Tempuh\b"
# Course code: two capital letters and four to six digits.
COURSE_CODE = r"\A[A-Z]{2}[0-9]{4,6}\z"
# Term in a course history cell: "2023/Gs" (odd semester) or "2023/Gn" (even).
TERM = r"([0-9]{4})/(Gs|Gn)"
# The characters of the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, Ogham space mark, en quad to hair space,
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Credits: ASCII digits only.
DIGITS = r"\A[0-9]+\z"
# Grade letter: one or more Unicode letters.
LETTERS = r"\A\p{L}+\z"

# Semester names for the two term codes.
ODD_SEMESTER = "Gasal"
EVEN_SEMESTER = "Genap"


class Layout(NamedTuple):
    """How transcripts of one print format are read.

    ``header`` captures the student number and the name, ``course_code`` matches
    the first cell of a course row, and ``term`` captures the first year and the
    semester code in a history cell.
    """

    header: str = HEADER
    course_code: str = COURSE_CODE
    term: str = TERM


STANDARD = Layout()
# The standard format, typed in any mixture of upper and lower case.
ANY_CASE = Layout(*("(?i)" + pattern for pattern in STANDARD))
