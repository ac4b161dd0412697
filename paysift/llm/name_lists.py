"""Word lists and alphabets for detecting personal names and generating surrogates."""

# Common given names by script and gender, excluding those that are also ordinary words.
GIVEN_NAMES = {
    ("Latin", "female"): """
        Alice Amelia Ana Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Helga Ingrid Isabel Jane Jennifer Jessica Julia Karen
        Laura Linda Lisa Lucia Margaret Maria Marie Mary Monika Olivia Patricia Sarah Sofia Sophie
        Susan Ursula""",
    ("Latin", "male"): """
        Ahmed Alejandro Andrew Antonio Carlos Charles Christopher Daniel David Diego François George
        Hans Jacques James Javier John Joseph José Juan Jürgen Klaus Louis Luis Matthew Michael
        Miguel Mohammed Nicolas Oliver Pablo Paul Peter Pierre Richard Robert Stefan Steven Thomas
        William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Άννα Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Honorifics. A capitalised word following one is treated as a name.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"

# Family name suffixes that indicate gender.
GENDERED_ENDINGS = """
    cka cki dóttir ev eva ov ova ová ska ski son ая ев ева ий ин ина ов ова ας ης ος ου"""

# Vowels and consonants per script, used to generate surrogate words.
ALPHABETS = {
    "Latin": ("aeiou", "bcdfghjklmnprstvz"),
    "Cyrillic": ("аеиоуыя", "бвгджзклмнпрстфхчш"),
    "Greek": ("αεηιουω", "βγδζθκλμνξπρστφχ"),
    "Arabic": ("اوي", "بتجحدرسشعفقكلمنه"),
    "Han": ("安文", "王李张刘陈杨黄赵吴周徐孙马朱胡林"),
}
