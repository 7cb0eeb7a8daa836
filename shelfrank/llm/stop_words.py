"""Common stop words. The stop word ratio distinguishes prose from lists and noise."""

# Lowercase articles, prepositions, conjunctions, pronouns and auxiliary verbs in four languages.
_BY_LANGUAGE = {
    "en": "a an and are as at be but by for from had has have he her his i if in is it its not of on or she so"
    " that the their they this to was we were which will with you",
    "de": "als am auch auf aus bei das dem den der des die ein eine er es für im in ist mit nach nicht sich sie"
    " sind und von wird zu",
    "fr": "à au aux avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui se sont sur"
    " un une",
    "es": "a al como con de del el en es la las lo los más no para pero por que se su un una y",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
