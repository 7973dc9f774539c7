"""Reference data on names, streets and scripts for PII detection and surrogate generation."""

# Common given names by script and gender. Each name is replaced by another from the same list.
GIVEN_NAMES = {
    ("latin", "female"): (
        "alice anna barbara camille carmen claire claudia elizabeth emily emma isabel jennifer "
        "julia laura linda lucia maria marie mary monika olivia patricia sarah sophie susan"
    ),
    ("latin", "male"): (
        "antonio carlos charles daniel david george jacques james javier john joseph juan klaus "
        "lukas michael miguel nicolas paul peter pierre richard robert stefan thomas william"
    ),
    (
        "cyrillic",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил павел сергей юрий",
    ("greek", "female"): "αικατερίνη άννα βασιλική γεωργία ελένη μαρία σοφία",
    ("greek", "male"): "γεώργιος γιάννης δημήτρης κώστας νίκος παναγιώτης χρήστος",
}

# Honorifics that mark the following capitalized words as a name. Kept to preserve gender.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Г-н Г-жа"

# Self-introduction phrases that precede a name.
INTRODUCTIONS = ("My name is", "Ich heiße", "Je m['’]appelle", "Me llamo", "Меня зовут")

# Street types by language, and particles linking them to the street name. Preserved in surrogates.
STREET_WORDS = {
    "english": "Street|Avenue|Road|Lane|Boulevard|Ave|Rd|Blvd",
    "german": "straße|strasse|gasse|allee|weg",
    "french": "rue|avenue|boulevard|chemin|impasse",
    "spanish": "Calle|Avenida|Paseo",
}
STREET_PARTICLES = "de la|del|des|de|du"

# Gendered suffixes of Slavic and Greek surnames. Preserved in surrogates.
GENDERED_ENDINGS = (
    "ova ov eva ev ska ski ова ов ева ев ина ин ская ский вна вич ου ος ης"
)

# Lowercase replacement alphabet for each character class; the first matching class is used.
# Vowels and consonants are separate classes so that generated words stay pronounceable.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvz",
    "[аеёиоуыэюяіїє]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αεηιουωάέήίόύώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζκλμνπρτφχ",
    r"\p{IsArmenian}": "աբգդեզիլկմնոսր",
    r"\p{IsGeorgian}": "აბგდევზიკლმნორ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsHebrew}": "בגדהזחטלמנסרשת",
    r"[\p{IsDevanagari}&&\p{L}]": "कगचजतदनपबमरलवस",
    r"[\p{IsBengali}&&\p{L}]": "কগচজতদনপবমরলস",
    r"[\p{IsTamil}&&\p{L}]": "கசடதநபமயரலவ",
    r"[\p{IsThai}&&\p{L}]": "กขคงจชดตนบปมรลส",
    r"\p{IsHiragana}": "あかきさしたちなはまみやらわ",
    r"\p{IsKatakana}": "アカキサシタチナハマミヤラワ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHan}": "安白成方高华金林明平山文新云",
    r"\p{L}": "bcdfghklmnprstvz",
}
