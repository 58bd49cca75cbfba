"""Word lists for detecting and replacing person names."""

from __future__ import annotations

# Common given names, grouped by script and gender. Replacements come from the same group.
GIVEN_NAMES = {
    "latin female": "Alice Amelia Barbara Camille Carmen Charlotte Claudia Elizabeth Emily Emma "
    "Fatima Giulia Hannah Isabel Jennifer Jessica Julia Laura Linda Lucía Margaret Maria Marie "
    "Mary Monika Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula Valentina".split(),
    "latin male": "Ahmed Andrew Antonio Carlos Charles Daniel David François George Giovanni "
    "Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed "
    "Oliver Paul Peter Pierre Rahul Richard Robert Thomas William Wolfgang".split(),
    "latin either": "Alex Casey Dominique Jamie Riley Robin Sam Sasha".split(),
    "cyrillic female": "Анна Екатерина Елена Ирина Мария Наталья Оксана Ольга Татьяна".split(),
    "cyrillic male": "Александр Алексей Андрей Дмитрий Иван Михаил Николай Олег Сергей".split(),
    "greek female": "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    "greek male": "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# English, German, French and Spanish honorifics that precede a name.
TITLES = (
    "Mr Mrs Ms Mx Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)

# Slavic, Nordic and Greek surname suffixes, preserved because they indicate gender.
GENDERED_ENDINGS = "ов ова ев ева ин ина ский ская ov ova ová ev eva ski ska son dóttir ος ης ας ου".split()
