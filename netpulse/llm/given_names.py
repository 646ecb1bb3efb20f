"""Common given names by script and gender.

No name is in two lists.  Names that are as often other words or places (April,
Paris, Christian, Jordan, ...) are left out.
"""

from __future__ import annotations

GIVEN_NAMES = [
    """James John Robert Michael William David Thomas Daniel Peter Paul Hans Klaus Pierre Jean Carlos José Antonio Luis
    Aaron Adam Adrian Ahmed Alan Albert Alejandro Alex Alexander Alexandre Alfred Ali Allan Álvaro Anders Andreas Andrés Andrew Andy Ángel Anthony Antoine António Arjun Arnaud Arnold Arthur
    Bastien Ben Benjamin Benoît Bernard Bernd Bernhard Bill Björn Bob Brandon Brian Bruce Bruno Bryan Carl Cédric Charles Christoph Christophe Christopher Claude Craig César
    Damien Denis Dennis Derek Didier Diego Dieter Dietmar Dirk Dominik Donald Douglas Dylan Eduardo Edward Emil Emilio Emmanuel Enrique Eric Erik Ernst Étienne Ethan Eugene Evan
    Fabian Felipe Felix Félix Fernando Florian Francesco Francisco François Frank Franz Frédéric Friedrich Fritz Gabriel Gary Gavin Geoffrey George Georg Georges Gérard Gerald Gerhard Gilles Giovanni Giuseppe Gonzalo Gregory Grégory Guido Guillaume Günter Günther Gustav Guillermo
    Harald Harold Harry Hassan Heinrich Heinz Helmut Henri Henry Herbert Hermann Holger Horst Howard Hugo Hussein Ian Ibrahim Ignacio Igor Ingo Isaac Iván Ivan Jack Jacob Jacques Jaime Jakob Jan Jason Javier Jeff Jeffrey Jens Jeremy Jérôme Jerry Jesse Jesús Jim Joachim Joaquín Jochen Joe Joel Johann Johannes Jonas Jonathan Jörg Jorge Joseph Joshua João Juan Julien Julio Jürgen Justin
    Kai Karl Karsten Keith Ken Kenneth Kevin Kurt Kyle Larry Lars Laurent Lawrence Leon León Leonard Leonardo Leo Liam Loïc Logan Lorenzo Louis Luc Luca Lucas Ludwig Lukas Lothar
    Manfred Manuel Marc Marcel Marco Marcos Marcus Mario Mark Markus Martin Mateo Mathieu Matteo Matthew Matthias Matthieu Maurice Max Maximilian Maxime Miguel Mike Mohamed Mohammed Moritz Muhammad Nathan Nicholas Nico Nicolas Nicolás Niels Niklas Noah Norbert
    Olaf Oliver Olivier Omar Oscar Óscar Otto Owen Pablo Pascal Patrick Pedro Philip Philipp Philippe Phillip Piotr Rafael Rainer Ralf Ralph Ramón Raúl Raymond René Ricardo Richard Roberto Rodrigo Roger Roland Rolf Roman Ronald Rubén Rudolf Russell Ryan
    Salvador Sam Samuel Santiago Scott Sean Sebastian Sébastien Sergio Simon Stefan Stéphane Stephan Stephen Steve Steven Stuart Sven Sylvain Terry Théo Theodor Thierry Thorsten Tim Timothy Tobias Todd Tom Tomás Torsten Travis Tyler Udo Ulrich Uwe Valentin Victor Vincent Vicente Volker
    Walter Wayne Werner Wilhelm Wolfgang Xavier Yann Yannick Yves Yusuf Zachary""",
    """Mary Patricia Jennifer Linda Elizabeth Susan Sarah Anna Julia Laura Ursula Monika Marie Sophie Carmen Lucía Isabel Elena
    Abigail Adriana Agnès Agnes Aisha Alba Alejandra Alexandra Alexis Alice Alicia Alison Amanda Amelia Amélie Amy Ana Andrea Angela Ángela Angelika Anita Anja Anke Ann Anne Annette Annie Antje Antonia Ashley Astrid Aurélie Ava Barbara Bárbara Beatriz Béatrice Beate Bernadette Bettina Beth Betty Beverly Birgit Bianca Brenda Brigitte Britta
    Camila Camille Carla Carol Carole Caroline Catherine Cathy Cécile Céline Chantal Chiara Chloe Chloé Christa Christiane Christina Christine Cindy Claire Clara Claudia Cläre Clémence Concepción Cristina Corinne Cornelia Cynthia
    Dagmar Daniela Danielle Deborah Debra Denise Diana Diane Dolores Donna Dora Doris Dorothea Dorothy Edith Eileen Elisa Elisabeth Élise Élodie Elke Ella Ellen Elsa Emilia Emily Émilie Emma Erica Erika Esther Eva Evelyn Fatima Fátima Fernanda Fiona Franziska Françoise Frances Frieda
    Gabriela Gabriele Gabrielle Geneviève Gerda Gertrud Gisela Gloria Greta Gudrun Hannah Hanna Heather Heidi Heike Helen Helena Hélène Helga Hildegard Ilse Ines Inés Inès Inge Ingrid Irene Irène Iris Irma Isabella Isabelle
    Jacqueline Jana Jane Janet Janice Jasmin Jeanne Jeannette Jenny Jessica Jill Joan Joanna Johanna Josefina Joyce Juana Judith Judy Julie Juliette Jutta Karen Karin Karina Karla Katharina Katherine Kathleen Kathrin Kathryn Katja Katie Kelly Kerstin Kimberly Kirsten Kristin
    Lara Lauren Laurence Léa Lea Lena Leonie Leticia Lieselotte Lina Lisa Lorena Louise Lucia Lucie Lucy Luisa Luise Lydia Madeleine Magdalena Manon Manuela Margaret Margarita Margarete Margot Marguerite María Maria Mariana Marianne Marina Marion Marlene Marta Martha Martina Martine Mathilde Megan Melanie Mélanie Melissa Mercedes Mia Michaela Michèle Michelle Mónica Monica Monique
    Nadia Nadine Nancy Natalia Natalie Nathalie Nicole Nina Noelia Nora Nuria Odile Olga Olivia Pamela Patrizia Paula Pauline Petra Pilar Priya Rachel Raquel Rebecca Regina Renate Renée Rita Rocío Rosa Rosemary Ruth
    Sabine Sabrina Samantha Sandra Sandrine Sandy Sara Sharon Shirley Sigrid Silke Silvia Simone Sofia Sofía Sonia Sonja Stefanie Stephanie Stéphanie Susana Susanne Suzanne Sylvia Sylvie Tamara Tanja Tatjana Teresa Theresa Thérèse Tina Tracy Ulrike Ute Valentina Valeria Valérie Vanessa Vera Verónica Veronika Véronique Waltraud Wendy Ximena Yolanda Yvonne Zoé Zoe""",
    """Иван Сергей Алексей Дмитрий Андрей Михаил Николай Владимир
    Александр Анатолий Антон Аркадий Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владислав Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Евгений Егор Игорь Илья Кирилл Константин
    Леонид Максим Матвей Никита Олег Павел Пётр Роман Руслан Семён Станислав Степан Тимофей Тимур Фёдор Эдуард Юрий Яков Ярослав""",
    """Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана
    Александра Алина Алиса Алла Анастасия Анжелика Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Евгения Екатерина Елизавета Жанна Зинаида Зоя Инна Карина Кира Кристина Ксения
    Лариса Лидия Любовь Людмила Маргарита Марина Надежда Нина Оксана Полина Раиса Римма София Софья Тамара Ульяна Юлия Яна""",
]
GIVEN_NAMES = [names.split() for names in GIVEN_NAMES]
