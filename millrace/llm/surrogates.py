"""Replaces personal data in texts by invented values of the same type and format.

A surrogate is a keyed permutation of the original: each letter or digit that may vary moves within
its own alphabet, by amounts drawn from the key and the other characters. So the same value has the
same surrogate in every document, different values never share one, and nothing has to be gathered
to make sure of it. First names move within a list of their gender and script.

Names are found by titles, listed first names, and phrases that go with names; a phrase alone doesn't make
names of words that are common or also stand in the text in lower case. Once a name is found, its other
parts are replaced wherever they stand in the text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache
from ipaddress import IPv4Address, IPv6Address
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from millrace.session import arrow_udf


def _letters(first: int, last: int, kind: str = "Lo") -> str:
    """The letters of one kind in a range of code points."""
    return "".join(c for c in map(chr, range(first, last + 1)) if unicodedata.category(c) == kind)


#: Letters that replace each other, so that a name stays pronounceable in its script.
ALPHABETS = (
    "0123456789",
    "aeiou", "AEIOU", "bcdfghjklmnprstvwz", "BCDFGHJKLMNPRSTVWZ", "qxy", "QXY",
    "áéíóú", "ÁÉÍÓÚ", "äöü", "ÄÖÜ", "àèêâîôû", "ÀÈÊÂÎÔÛ",
    "аеиоуыэюя", "АЕИОУЫЭЮЯ", "бвгджзклмнпрстфхцчшщ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "ΑΕΗΙΟΥΩ", "βγδζθκλμνξπρστφχψ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
    "άέήίόύώ", "ΆΈΉΊΌΎΏ", "ёіїє", "ЁІЇЄ", "åæøœãõëïÿ", "ÅÆØŒÃÕËÏŸ", "ñçßłšžčřćńýśźżđğşťďňľ", "ÑÇŁŠŽČŘĆŃÝŚŹŻĐĞŞŤĎŇĽ", "ąęėįųūāēīőűůěıăţțș", "ĄĘĖĮŲŪĀĒĪŐŰŮĚĂŢȚȘ",
    _letters(0x5D0, 0x5EA), _letters(0x620, 0x64A), _letters(0x671, 0x6D3), _letters(0x561, 0x586, "Ll"), _letters(0x531, 0x556, "Lu"), _letters(0x10D0, 0x10F0),
    *(_letters(start + 0x15, start + 0x39) for start in range(0x900, 0xD80, 0x80)), _letters(0xE01, 0xE2E),
    _letters(0x3041, 0x3096), _letters(0x30A1, 0x30FA), _letters(0x4E00, 0x9FFF), _letters(0xAC00, 0xD7A3),
)
HEX = ("0123456789abcdef",)
SERIAL = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Given names by gender and script; a name is replaced by another one of its own list.
GIVEN_NAMES = {
    "female": """Abigail Ada Adele Agnes Aisha Alexandra Alice Alicia Alison Amanda Amelia Amy Ana Andrea Angela Angelina Anita Ann Anna Anne Annette Antonia Ashley
        Astrid Audrey Barbara Beatrice Beatriz Becky Bernadette Beth Betty Beverly Bianca Birgit Brenda Bridget Brigitte Camille Carla Carmen Carol Carolina Caroline
        Carolyn Catalina Catherine Cecilia Céline Chantal Charlotte Cheryl Chiara Chloe Christina Christine Cindy Claire Clara Claudia Colette Concepción Connie Corinne
        Cristina Cynthia Daniela Danielle Deborah Debra Denise Diana Diane Dolores Donna Dorothy Edith Eileen Elaine Eleanor Elena Elisa Elisabeth Elizabeth Ella Ellen
        Elsa Emily Emma Erika Esther Eva Evelyn Fatima Fiona Florence Frances Francesca Françoise Frida Gabriela Gabriele Gertrud Gisela Giulia Gloria Greta Hannah Heather
        Heidi Heike Helen Helena Hélène Helga Ines Ingrid Irene Irina Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmine Jean Jennifer Jenny Jessica Joan Joanna
        Johanna Josephine Joyce Juana Judith Judy Julia Julie Juliette Karen Karin Katarina Katharina Katherine Kathleen Kathryn Katja Kelly Kimberly Kirsten Kristen Laura
        Lauren Lea Leila Lena Leticia Linda Lisa Louise Lucía Lucia Lucy Luisa Lydia Madeleine Magdalena Manon Margaret Margarita Maria María Marianne Marie Marina Marion
        Marta Martha Martina Martine Mary Mathilde Megan Melanie Melissa Mercedes Michelle Mila Miriam Monica Monika Monique Nadia Nancy Naomi Natalia Natalie Nathalie Nicole
        Nina Nora Olga Olivia Pamela Patricia Paula Pauline Petra Pilar Priya Rachel Rebecca Regina Renate Rita Rosa Rosario Roxana Ruth Sabine Samantha Sandra Sara Sarah
        Sharon Shirley Silvia Simone Sofia Sofía Sonia Sophia Sophie Stephanie Susan Susanne Svetlana Sylvie Tamara Tanja Tatiana Teresa Theresa Tina Ulrike Ursula Valentina
        Valerie Vanessa Vera Veronica Véronique Victoria Virginia Wendy Yolanda Yvonne Zoe""".split(),
    "male": """Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alexei Alfred Ali André Andreas Andrés Andrew Andrzej Ángel
        Anthony Antoine Anton Antonio Arjun Arnold Arthur Benjamin Bernard Bernd Boris Brandon Brian Bruce Bruno Bryan Carl Carlos Charles Christian Christoph Christophe Christopher
        Claude Claus Craig Daniel Dariusz David Dennis Diego Dieter Dietrich Dimitri Dirk Dmitri Donald Douglas Edgar Eduardo Edward Emil Emilio Emmanuel Enrique Eric Erich Erik Ernst
        Eugene Evan Fabian Felipe Felix Ferdinand Fernando Florian Francesco Francis Francisco François Frank Franz Fred Frédéric Friedrich Gabriel Gary Geoffrey Georg George
        Georges Gerald Gerhard Gilbert Giovanni Giuseppe Gonzalo Gregory Guido Guillaume Günter Gustav Hans Harald Harold Harry Hassan Heinrich Heinz Helmut Henri Henry Herbert
        Hermann Horst Howard Hugo Ian Ibrahim Igor Ismail Ivan Jack Jacob Jacques Jakob James Jan Jason Javier Jeffrey Jeremy Jerry Jesús Joachim Joaquín Joe Johann Johannes John Jonas
        Jonathan Jordan Jorge José Joseph Joshua Juan Jürgen Julien Julian Justin Karl Keith Kenneth Kevin Klaus Kurt Larry Lars Laurent Lawrence Leonard Leonardo Lorenzo Louis Luca Lucas
        Ludwig Luigi Luis Lukas Manfred Manuel Marc Marcel Marco Marcus Mario Markus Martin Matteo Matthew Matthias Mathieu Maurice Max Maximilian Michael Michel Miguel Mikhail Mohamed
        Mohammed Muhammad Nathan Neil Nicholas Nicolas Nikolai Nikolaus Norbert Oliver Olivier Omar Oscar Oskar Otto Pablo Paolo Pascal Patrick Paul Pavel Pedro Peter Philip Philipp Philippe
        Pierre Rafael Rainer Ralf Ralph Ramón Raúl Raymond René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Ronald Rudolf Russell Ryan Salvador Samuel Santiago Scott Sean
        Sebastian Sébastien Sergei Sergio Simon Stanislav Stefan Stephen Steven Sven Théo Theodor Thierry Thomas Timothy Tobias Tomás Udo Uwe Victor Vincent Vladimir Volker Walter Werner
        Wilhelm William Wolfgang Xavier Yuri Yusuf Yves""".split(),
    "female, Cyrillic": "Александра Алина Анастасия Анна Валентина Вера Виктория Галина Дарья Екатерина Елена Ирина Ксения Лариса Людмила Марина Мария Надежда Наталья Нина Ольга Полина Светлана Софья Татьяна Юлия".split(),
    "male, Cyrillic": "Александр Алексей Андрей Антон Борис Василий Виктор Владимир Григорий Дмитрий Евгений Иван Игорь Константин Максим Михаил Николай Олег Павел Пётр Роман Сергей Степан Фёдор Юрий".split(),
    "female, Greek": "Άννα Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία".split(),
    "male, Greek": "Αλέξανδρος Ανδρέας Αντώνης Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης Πέτρος".split(),
    "female, Arabic": "أمينة خديجة زينب سارة عائشة فاطمة ليلى مريم نور هدى".split(),
    "male, Arabic": "أحمد إبراهيم حسن حسين خالد سعيد عمر محمد محمود مصطفى يوسف".split(),
}
TITLES = """Mrs. Ms. Miss Frau Madame Mme Mlle Señora Sra. Signora Госпожа Κυρία السيدة Mr. Mrs Ms Mr Herr Herrn Monsieur Señor Sr. Signor Господин Κύριος السيد
    Dr. Dr Prof. Professor Doctor Docteur Доктор Профессор الدكتور الدكتورة Sir Dame Rev. Capt. Col. Gen. Lt. Sgt. Sen. Gov. Hon.""".split()
#: Words that are part of a surname.
PARTICLES = "van von der den de del della di da dos du la le ten ter zu zum bin ibn al el".split()
#: What stands before and after names; after the first, one word is enough.
BEFORE_NAMES = ("my name is ", "My name is ", "Name: ", "name: ", "Dear ", "Sincerely, ", "regards, ", "Regards, ", "je m'appelle ", "Je m'appelle ", "ich heiße ", "Ich heiße ", "me llamo ", "Me llamo ", "меня зовут ", "Меня зовут ")
AFTER_NAMES = "said says wrote writes told asked replied explained added sagte schrieb dijo escribió".split()
#: Capitalised words that stand where names do, but name nobody: words that begin sentences, salutations and offices.
COMMON_WORDS = frozenset("""a about after all also although an and another any as at because before both but by during each even every few first for from he her here his how however
    i if in it its last many most much my neither next no nobody none nor not now of on one only or our she since so some someone still such that the their then there these they this those
    three through thus to today two until we what when where which while who why with yesterday yet you your
    audience chair chairman chairwoman chief citizens colleague colleagues committee company council court customer customers department director editor everybody everyone friend friends
    general government governor guest guests judge king ladies listeners madam manager mayor member members minister ministry office officer officials parents police president prince
    princess queen reader readers secretary senator sir sirs spokesman spokesperson spokeswoman staff students support team user users volunteers white house
    aber alle als am auch auf das dem den denn der des die doch ein eine einer er es für hier ich ihr im in ist man mein mit nach nicht noch nun nur sie so und unser von wenn wer wie wir zu
    au aucun aussi avec ce ces cet cette chaque comme dans de des deux du elle en est et il ils je la le les leur leurs mais mon ne nos notre nous on ou par plus pour quand que qui sa si son sur tous tout un une vous
    al algunos aquí cada como con cuando de del dos el ella ellos en entonces ese esta este hoy la las lo los más mi muchos nada ni no nuestro para pero por que quien se si sin su sus también todo todos un una uno y ya yo""".split())
#: Chinese and Korean names end before a title; Chinese ones begin with one of few surnames.
CHINESE_SURNAMES = "王李张張刘劉陈陳杨楊赵趙黄黃周吴吳徐孙孫胡朱高林何郭马馬罗羅梁宋郑鄭谢謝韩韓唐冯馮于董萧蕭程曹袁邓鄧许許傅沈曾彭吕呂苏蘇卢盧蒋蔣蔡贾賈丁魏薛叶葉阎余潘杜戴夏钟鍾汪田任姜范方石姚谭譚廖邹鄒熊金陆陸郝孔白崔康毛邱秦江史顾顧侯邵孟龙龍万萬段雷钱錢汤湯尹黎易常武乔喬贺賀赖賴龚龔文"
_GENDER = {name: group for group, names in GIVEN_NAMES.items() for name in names}


class Kind(NamedTuple):
    """A type of personal data: how it is found, what else must hold, and how it is replaced."""

    name: str
    pattern: re.Pattern
    holds: Callable[[str], bool]
    replace: Callable[[str, bytes], str]


@lru_cache(maxsize=100)
def _alphabet_of(alphabets: tuple[str, ...]) -> dict[str, str]:
    return {c: a for a in alphabets for c in a}


def permute(text: str, key: bytes, alphabets: tuple[str, ...] = ALPHABETS, tweak: str = "") -> str:
    """Moves characters within their alphabets, reversibly; characters of none stay.

    Even and odd places take turns: one half moves by amounts that depend on the key and the
    other half, so that texts of one format are permuted among themselves.
    """
    where = _alphabet_of(alphabets)
    places = [i for i, c in enumerate(text) if c in where]
    chars = list(text)
    shape = "".join(where[c][0] if c in where else c for c in text)
    for turn in range(6):
        moved, fixed = places[turn % 2 :: 2], places[(turn + 1) % 2 :: 2]
        seed = f"{tweak}\0{shape}\0{turn}\0{''.join(chars[i] for i in fixed)}".encode()
        amounts = hashlib.shake_256(hashlib.blake2b(seed, key=key).digest()).digest(4 * len(moved))
        for n, i in enumerate(moved):
            letters = where[chars[i]]
            chars[i] = letters[(letters.index(chars[i]) + int.from_bytes(amounts[4 * n : 4 * n + 4], "big")) % len(letters)]
    return "".join(chars)


def refill(value: str, digits: str) -> str:
    """The value with its digits replaced in order, so that its grouping stays."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in value)


def check_digit(digits: str) -> int:
    """The digit that makes a card number valid when added at its end."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _card(value: str, key: bytes) -> str:
    """Keeps the first digit, which names the network, the grouping, and whether the number is valid."""
    digits = re.sub(r"\D", "", value)
    body = digits[0] + permute(digits[1:-1], key, tweak="card" + digits[0])
    offset = int(digits[-1]) - check_digit(digits[:-1])
    return refill(value, body + str((check_digit(body) + offset) % 10))


def _address(value: str, key: bytes) -> str:
    """Another address of the same kind, public or not, moved as eight hexadecimal digits. Those of
    the other kind are passed over, which keeps the move reversible."""
    address = IPv4Address(value)
    while True:
        address = IPv4Address(int(permute(f"{int(address):08x}", key, HEX, "address"), 16))
        if address.is_global == IPv4Address(value).is_global:
            return str(address)


def _long_address(value: str, key: bytes) -> str:
    """Keeps the network's first half, which says of what kind it is, or that an IPv4 address follows."""
    address = IPv6Address(value)
    digits = f"{int(address):032x}"
    kept = 24 if address.ipv4_mapped else 8
    return str(IPv6Address(int(digits[:kept] + permute(digits[kept:], key, HEX, "address" + digits[:kept]), 16)))


def _valid_long_address(value: str) -> bool:
    try:
        address = IPv6Address(value)
    except ValueError:
        return False
    return not address.is_unspecified and not address.is_loopback


def _email(value: str, key: bytes) -> str:
    """Keeps the last part of the domain."""
    name, _, ending = value.rpartition(".")
    return f"{permute(name, key, tweak='email')}.{ending}"


def _phone(value: str, key: bytes) -> str:
    """Keeps the country code and the way the number is written, which doesn't matter for the rest."""
    country = re.match(r"\+\d{1,3}(?=\D)|\+\d\d|", value)[0]
    rest = value[len(country) :]
    return country + refill(rest, permute(re.sub(r"\D", "", rest), key, tweak="phone"))


def _valid_phone(value: str) -> bool:
    """Whether there are as many digits as in a phone number, and not grouped like those of an amount."""
    return 8 <= sum(map(str.isdigit, value)) <= 15 and not re.fullmatch(r"[1-9]\d{0,2}(?:([ .-])\d{3})(?:\1\d{3})+", value)


def _secret(value: str, key: bytes) -> str:
    """Keeps what says which kind of secret it is; hexadecimal ones stay so."""
    label = re.match(r"(?i)(?:[\w-]+\s*[=:]\s*[\"']?|AKIA|gh[pousr]_|sk-)", value)[0]
    secret = value[len(label) :]
    return label + permute(secret, key, HEX if re.fullmatch(r"[0-9a-f]+", secret) else SERIAL, "secret")


def _account(value: str, key: bytes) -> str:
    """Keeps country, grouping and a valid checksum."""
    plain = value.replace(" ", "")
    body = permute(plain[4:], key, SERIAL, "account" + plain[:2])
    number = int("".join(str(int(c, 36)) for c in body + plain[:2] + "00"))
    new = iter(f"{plain[:2]}{98 - number % 97:02d}{body}")
    return "".join(c if c == " " else next(new) for c in value)


def _valid_account(value: str) -> bool:
    plain = value.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


@lru_cache(maxsize=1000)
def _partners(group: str, key: bytes) -> dict[str, str]:
    names = sorted(set(GIVEN_NAMES[group]), key=lambda n: hashlib.blake2b(n.encode(), key=key).digest())
    return dict(zip(names, [*names[1:], names[0]], strict=True))


def _name(word: str, key: bytes) -> str:
    """A given name's partner in its list, whose order the key decides; other names are permuted."""
    return _partners(_GENDER[word], key)[word] if word in _GENDER else permute(word, key, tweak="name")


def _person(value: str, key: bytes) -> str:
    """Titles and particles stay; a given name gets one of its gender, and a surname is the same with any title."""
    return "".join(w if not w.strip() or w in _KEPT else _name(w, key) for w in re.split(r"(\s+)", value))


def _name_parts(value: str) -> set[str]:
    """The words of a name that tell who it is, without initials."""
    return {w for w in value.split() if w not in _KEPT and not re.fullmatch(r"\w\.?", w)}


_TITLES = frozenset(TITLES)
_KEPT = frozenset([*TITLES, *PARTICLES])


def _names() -> re.Pattern:
    any_of = lambda names: "|".join(re.escape(n) for n in sorted(names, key=len, reverse=True))
    part = r"[^\W\d_a-zà-öø-ÿа-яёα-ωά-ώ][^\W\d_]+"
    word = rf"(?:[DO]['’])?{part}(?:[-'’]{part})*"
    rest = rf"(?: [^\W\d_a-z]\.)*(?: (?:{any_of(PARTICLES)}))*"
    before = "|".join(f"(?<={re.escape(b)})" for b in BEFORE_NAMES)
    return re.compile(
        rf"(?=[^\W\d_a-zà-öø-ÿа-яёα-ω])(?<!\w)(?:(?:(?:{any_of(TITLES)}) )+(?:[^\W\d_a-z]\. )*(?:(?:{any_of(PARTICLES)}) )*{word}(?:{rest} {word}){{0,3}}"
        rf"|(?:{any_of(_GENDER)})(?:-{part})?(?:{rest} {word}){{1,3}}"
        rf"|(?:{before}){word}(?:{rest} {word}){{0,3}}"
        rf"|{word}{rest} {word}(?= (?:{any_of(AFTER_NAMES)})\b))(?!\w)"
    )


#: Names in scripts without spaces or capitals, which end before a title.
_EASTERN_NAMES = re.compile(
    rf"[{CHINESE_SURNAMES}][\u4e00-\u9fff]{{0,2}}?(?=先生|女士|小姐|太太|教授|博士|医生|醫生)|(?<!\w)[가-힣]{{2,4}}(?= ?(?:씨|님|교수|박사)(?!\w))"
)
_EASTERN = re.compile(r"[\u3040-\u30ff\u4e00-\u9fff\uac00-\ud7a3]")


_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ALWAYS = lambda value: True
#: Earlier types win where matches overlap.
KINDS = (
    Kind("email", re.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.\w{2,}"), _ALWAYS, _email),
    Kind("secret", re.compile(r"(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?)[^\s\"',;]{6,}|\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{30,}|sk-\w{20,})\b"), _ALWAYS, _secret),
    Kind("account", re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), _valid_account, _account),
    Kind("address", re.compile(r"(?=[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]{0,4}:)(?<![\w:.])[0-9A-Fa-f:]{3,39}(?:(?<=:)\d+(?:\.\d+){3}|(?<!:)|(?<=::))(?![\w:]|\.\d)"), _valid_long_address, _long_address),
    Kind("address", re.compile(rf"(?<![\w.]){_BYTE}(?:\.{_BYTE}){{3}}(?!\w|\.\d)"), _ALWAYS, _address),
    Kind("card", re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)"), _ALWAYS, _card),
    Kind("identity", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"), _ALWAYS, lambda value, key: permute(value, key, tweak="identity")),
    Kind("phone", re.compile(r"(?<![\w.+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\w-]|\.\d)|(?<!\w)\+\d{9,14}(?!\w)|(?<![\w.+])(?:\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,7}|0\d(?:[ .-]\d\d){4})(?![\w-]|\.\d)"), _valid_phone, _phone),
    Kind("person", _names(), _ALWAYS, _person),
)


def _ordinary(word: str, text: str) -> bool:
    """Whether a capitalised word is a common one, or stands in the text in lower case too."""
    lower = word.lower()
    return lower in COMMON_WORDS or (lower != word and re.search(rf"(?<!\w){re.escape(lower)}(?!\w)", text) is not None)


def _names_someone(value: str, text: str) -> bool:
    """Whether a title or a listed given name shows that a person is meant, or else no word is an ordinary one."""
    words = value.split()
    return any(w in _TITLES or w.split("-")[0] in _GENDER for w in words) or not any(_ordinary(p, text) for p in _name_parts(value))


def find_personal(text: str) -> list[tuple[int, int, Kind]]:
    """Spans of personal data in order, none overlapping."""
    taken: list[tuple[int, int, Kind]] = []  # in order
    digits = re.search(r"\d", text)

    def take(kind: Kind, pattern: re.Pattern) -> None:
        for m in pattern.finditer(text):
            at = bisect_left(taken, m.start(), key=lambda span: span[0])
            free = (not at or taken[at - 1][1] <= m.start()) and (at == len(taken) or m.end() <= taken[at][0])
            if free and kind.holds(m[0]) and (kind.name != "person" or _names_someone(m[0], text)):
                taken.insert(at, (m.start(), m.end(), kind))

    for kind in KINDS:
        if (kind.name == "email" and "@" not in text) or (kind.name not in ("email", "secret", "person") and not digits):
            continue
        take(kind, kind.pattern)
    if _EASTERN.search(text):
        take(KINDS[-1], _EASTERN_NAMES)
    parts = {part for begin, end, kind in taken if kind.name == "person" for part in _name_parts(text[begin:end]) if not _ordinary(part, text)}
    if parts:
        anywhere = [re.escape(p) if _EASTERN.match(p) else rf"(?<!\w){re.escape(p)}(?!\w)" for p in sorted(parts, key=len, reverse=True)]
        take(KINDS[-1], re.compile("|".join(anywhere)))
    return taken


def replace_personal(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with surrogates, and the types of what was replaced, in order."""
    parts, at, kinds = [], 0, []
    originals: dict[tuple[str, str], str] = {}
    for begin, end, kind in find_personal(text):
        surrogate = kind.replace(text[begin:end], key)
        while originals.setdefault((kind.name, surrogate), text[begin:end]) != text[begin:end]:
            surrogate = kind.replace(surrogate, key)  # someone else's in this text
        parts += [text[at:begin], surrogate]
        at = end
        kinds.append(kind.name)
    return "".join([*parts, text[at:]]), kinds


def with_surrogates(text: str | Column, key: str) -> Column:
    """A struct of the ``text`` with personal data replaced and the ``kinds`` replaced in it.

    The key is a secret of the caller's: whoever has it can find out originals. Null stays null.
    """
    secret = hashlib.sha256(key.encode()).digest()
    kind = pa.struct([("text", pa.string()), ("kinds", pa.list_(pa.string()))])

    @arrow_udf("struct<text string, kinds array<string>>")
    def replaced(texts: pa.Array) -> pa.Array:
        rows = [(None, []) if t is None else replace_personal(t, secret) for t in texts.to_pylist()]
        columns = [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(columns, fields=list(kind))

    return replaced(text)
