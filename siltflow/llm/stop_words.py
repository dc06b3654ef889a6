"""Stop word lists. A text's stop word ratio helps distinguish prose from lists, menus and noise."""

# The most common articles, pronouns, prepositions, conjunctions and auxiliaries in each language.
STOP_WORDS_BY_LANGUAGE = {
    "en": "a about after all also an and are as at be been but by can for from had has have he her his "
    "i if in is it its more not of on one or our she so than that the their there they this to was we "
    "were what when which who will with would you",
    "de": "aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es "
    "für hat ich im in ist mit nach nicht noch oder sich sie sind um und von vor war werden wie wird zu",
    "es": "a al como con de del el en entre es esta este ha la las le lo los más muy no o para pero por "
    "que se sin sobre son su sus un una y ya",
    "fr": "à au aux avec ce cette comme dans de des du elle en est et il ils je la le les leur mais ne "
    "nous on ou par pas plus pour que qui sa se ses son sont sur un une vous",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
